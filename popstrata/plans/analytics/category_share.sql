-- uses: current_cells
with categories as (
    select
        dataset, d1c as Cod_UF, d2n as Ano, d3c as Cod_Variavel, d4c as Cod_Categoria,
        max(number) as Valor
    from current_cells
    where isfinite(number) and number >= 0
        and d1c is not null and d2n is not null and d3c is not null and d4c is not null
    group by all
)
select
    *,
    sum(Valor) over breakdown as category_total,
    rank() over (breakdown order by Valor desc) as Ranking,
    100 * Valor / nullif(category_total, 0) as share_pct
from categories
window breakdown as (partition by dataset, Cod_UF, Ano, Cod_Variavel)
