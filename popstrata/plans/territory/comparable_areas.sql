-- uses: estimates
with recursive links as (
    select unnest([old_code, new_code]) as code, unnest([new_code, old_code]) as other
    from boundary_changes
    where old_code is not null and new_code is not null
),
reachable as (
    select code, code as other from links
    union
    select reachable.code, links.other from reachable join links on links.code = reachable.other
),
areas as (select code, min(other) as least_code, count(*) as codes from reachable group by all)
select
    coalesce(least_code, Cod_UF) as area_code, Ano, coalesce(codes, 1) as member_count,
    count(*) as reporting_count, sum(Populacao) as population_sum
from estimates
left join areas on code = Cod_UF
group by all
