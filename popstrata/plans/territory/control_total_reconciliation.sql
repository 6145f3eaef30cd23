-- uses: control_totals, estimates
with children as (
    select parent_code, Ano, Populacao
    from estimates
    join territories on territory_code = Cod_UF
    where parent_code <> Cod_UF
)
select
    parent_code, Ano, control_total,
    count(Populacao) as child_count,
    coalesce(sum(Populacao), 0) as child_sum,
    child_sum - control_total as difference,
    50 * abs(difference) <= control_total as is_within
from control_totals
left join children using (parent_code, Ano)
group by parent_code, Ano, control_total
