-- uses: current_cells
with numbers as (
    select dataset, left(printf('%.14e', abs(number)), 1) as leads_with, unnest(range(1, 10)) as n
    from current_cells
    where isfinite(number) and number <> 0
)
select
    dataset, n::int as digit,
    count(*) filter (leads_with = n::varchar) as cell_count,
    100 * cell_count / count(*) as observed_pct,
    100 * log10(1 + 1 / n) as expected_pct
from numbers
group by dataset, n
