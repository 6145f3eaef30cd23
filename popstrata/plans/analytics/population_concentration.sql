-- uses: estimates
with placed as (
    select
        *,
        count(*) over in_year as n,
        sum(Populacao) over in_year as total,
        row_number() over (in_year order by Populacao desc, Cod_UF) as place,
        sum(Populacao) over (in_year order by Populacao desc, Cod_UF) as held
    from estimates
    window in_year as (partition by Ano)
)
select
    Ano, n as territory_count, total as population_sum,
    sum((n + 1 - 2 * place) * Populacao) / nullif(n * total, 0) as gini,
    min(place) filter (2 * held >= total and total > 0) as half_count,
    100 * sum(Populacao) filter (place <= 10) / nullif(total, 0) as top_ten_pct
from placed
group by Ano, n, total
