-- uses: current_cells
select
    dataset, d3c as Cod_Variavel, mc as Cod_Unidade_Medida, nc as Cod_Nivel_Territorial,
    d2n as Ano, d1c as Cod_UF, number as Valor,
    rank() over (series order by number desc) as Ranking,
    100 * number / nullif(sum(number) over series, 0) as share_pct,
    avg(number) over (partition by dataset, d3c, mc, nc, d2n, left(d1c, 1)) as regional_mean,
    number - regional_mean as regional_gap
from current_cells
join dataset_catalog using (dataset)
where is_enabled and isfinite(number) and d4c is null and d1c is not null and d2n is not null
window series as (partition by dataset, d3c, mc, nc, d2n)
