-- uses: estimates
with trends as (
    select
        Cod_UF,
        regr_slope(ln(Populacao), Ano::int) as slope,
        avg(Ano::int) as mean_year,
        avg(ln(Populacao)) as mean_log,
        count(*)::int as point_count,
        unnest(range(2025, 2030)) as target
    from estimates
    where Populacao > 0 and Ano between '2015' and '2024'
    group by Cod_UF
    having count(*) >= 5 and max(Ano) = '2024'
)
select
    Cod_UF, target::varchar as Ano, exp(mean_log + slope * (target - mean_year)) as forecast,
    exp(slope) as growth_factor, point_count
from trends
