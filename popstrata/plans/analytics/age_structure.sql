-- uses: current_cells
with bands as (
    select d1c as Cod_UF, d2n as Ano, d4c as band, max(number) as people
    from current_cells
    where dataset = 'faixas_etarias' and isfinite(number) and number >= 0 and d1c is not null
        and regexp_full_match(d2n, '[0-9]{4}') and d4c in ('0', '15', '30', '45', '60', '75')
    group by all
)
select
    Cod_UF, Ano,
    aged['0'] as young,
    aged['15'] + aged['30'] + aged['45'] as working,
    aged['60'] + aged['75'] as elderly,
    100 * (young + elderly) / nullif(working, 0) as dependency_ratio,
    100 * elderly / nullif(young, 0) as ageing_index
from (select Cod_UF, Ano, map_from_entries(list((band, people))) as aged from bands group by all)
