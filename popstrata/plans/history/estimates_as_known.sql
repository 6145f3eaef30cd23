-- uses: estimates, valid_revisions
select Cod_UF, Ano, Populacao, revision_id
from (
    select * from estimates
    union all by name
    select * from valid_revisions
    where revision_id in (
        select revision_id from populacao_revisions
        where received_at <= timestamptz '2025-05-10 00:00:00+00'
    )
)
qualify Populacao is not null and row_number() over (
    partition by Cod_UF, Ano order by published_at desc nulls last, revision_id desc
) = 1
