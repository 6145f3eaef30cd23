-- Each usable revision once. A delete has no Populacao.
-- uses: revision_cells
select distinct
    d1c as Cod_UF, d2n as Ano, d1n as UF, if(change_type = 'delete', null, number) as Populacao,
    revision_id, published_at
from revision_cells
where d1c is not null
    and regexp_full_match(d2n, '[0-9]{4}')
    and (change_type = 'delete' or (isfinite(number) and number >= 0))
