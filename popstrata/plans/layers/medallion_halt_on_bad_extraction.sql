-- uses: extracted_cells
with runs as (
    select
        run_date,
        count(is_data) as bronze_rows,
        count(*) filter (is_data) as silver_rows,
        count(*) filter (has_null_key) as null_count,
        count(*) filter (is_negative) as negative_count,
        if(null_count + negative_count = 0, 'published', 'halted') as outcome,
        sum(Populacao) as population
    from (select distinct run_date from api_responses)
    left join extracted_cells using (run_date)
    group by run_date
)
select
    runs.* exclude (population),
    gold.run_date as gold_run_date,
    gold.silver_rows as gold_share_rows,
    gold.population as gold_population
from runs
left join runs as gold on gold.outcome = 'published' and gold.run_date <= runs.run_date
qualify row_number() over (partition by runs.run_date order by gold.run_date desc) = 1
