-- uses: estimates
select
    Ano, state_code, Cod_UF, territory_name,
    (rank() over (in_state order by Populacao desc))::int as Ranking,
    Populacao,
    100 * Populacao / nullif(sum(Populacao) over in_state, 0) as state_pct,
    100 * sum(Populacao) over (in_state order by Populacao desc)
        / nullif(sum(Populacao) over in_state, 0) as cumulative_pct
from estimates
join federal_units on state_code = left(Cod_UF, 2)
left join territories on territory_code = Cod_UF
window in_state as (partition by Ano, state_code)
qualify Ranking <= 10
