-- uses: estimates
select
    Cod_UF, Ano, parent_code, Populacao,
    count(*) over district as member_count,
    sum(Populacao) over district as parent_total,
    100 * Populacao / nullif(parent_total, 0) as parent_pct,
    Populacao - (parent_total - Populacao) / nullif(member_count - 1, 0) as gap_to_others
from estimates
join territories on territory_code = Cod_UF
where parent_code is not null
window district as (partition by parent_code, Ano)
