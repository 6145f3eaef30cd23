-- uses: estimates, register_walks
select
    ancestor.territory_code, Ano, level_code,
    count(*) as descendant_count, sum(Populacao) as population_sum
from estimates
join register_walks as walk on walk.territory_code = Cod_UF
join territories as ancestor on ancestor.territory_code = reached
where reached <> Cod_UF
group by all
