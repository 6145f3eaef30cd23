-- uses: estimates, revision_cells
select distinct
    revision_id, Cod_UF, Ano, Populacao, number as new_value,
    100 * (number - Populacao) / nullif(Populacao, 0) as change_pct
from revision_cells
join estimates on Cod_UF = d1c and Ano = d2n
where change_type <> 'delete' and isfinite(number) and 10 * abs(number - Populacao) > Populacao
