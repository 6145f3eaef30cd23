-- uses: valid_revisions
with changes as (
    select * from valid_revisions
    qualify Populacao is distinct from lag(Populacao) over (
        partition by Cod_UF, Ano order by published_at, revision_id
    )
)
select
    revision_id, Cod_UF, Ano, Populacao, published_at as valid_from,
    lead(published_at) over (
        partition by Cod_UF, Ano order by published_at, revision_id
    ) as valid_to,
    valid_to is null as is_current
from changes
qualify Populacao is not null
