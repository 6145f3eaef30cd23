-- uses: response_cells
with entries as (
    select
        run_date,
        unnest(json_keys(cell)) as json_key,
        unnest(json_type(cell, '$.*')) as kind
    from response_cells
),
runs as (select run_date, count(*) as objects from response_cells group by all)
select
    run_date, json_key,
    (row_number() over (partition by run_date order by json_key))::int as ordinal,
    count(*) filter (kind = 'VARCHAR') as string_count,
    count(*) filter (kind = 'NULL') as null_count,
    count(*) filter (kind not in ('VARCHAR', 'NULL')) as other_count,
    objects - count(*) as missing_count,
    min(run_date) over (partition by json_key) as first_run_date
from entries
join runs using (run_date)
group by run_date, json_key, objects
