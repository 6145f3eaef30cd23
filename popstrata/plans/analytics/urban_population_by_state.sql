-- uses: current_cells, estimates
with rates as (
    select d1c as Cod_UF, d2n as Ano, max(number) as rate
    from current_cells
    where dataset = 'taxa_urbana' and d4c is null and number between 0 and 100
    group by all
)
select
    Ano, left(Cod_UF, 2) as state_code,
    sum(Populacao * rate / 100) as urban_people,
    100 * urban_people / nullif(sum(Populacao) filter (rate is not null), 0) as urban_pct,
    100 * sum(Populacao) filter (rate is not null) / nullif(sum(Populacao), 0) as covered_pct
from estimates
left join rates using (Cod_UF, Ano)
group by Ano, state_code
having count(rate) > 0
