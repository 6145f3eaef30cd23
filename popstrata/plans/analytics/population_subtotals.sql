-- uses: estimates
select
    Ano, area_level, area_code,
    count(*) as territory_count,
    sum(Populacao) as population_sum,
    avg(Populacao) as population_mean,
    min(Populacao) as population_min,
    max(Populacao) as population_max
from (
    select
        Ano, Populacao,
        unnest(['state', 'region', 'country']) as area_level,
        unnest([ifnull(state_code, 'unknown'), ifnull(region_code, 'unknown'), '0']) as area_code
    from estimates
    left join federal_units on state_code = left(Cod_UF, 2)
)
group by all
