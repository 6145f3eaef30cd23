-- uses: indicator_cells
with loads as (
    select
        dataset, loaded_at,
        count(*) filter (v <> 'Valor') as row_count,
        count(*) filter (v <> 'Valor' and (d1n is null or d2n is null)) as null_count,
        count(*) filter (number < 0) as negative_count,
        count(*) filter (v <> 'Valor' and number is null) as unreadable_count
    from indicator_cells
    group by all
)
select
    loads.*,
    row_count - lag(row_count) over (partition by dataset order by loaded_at) as row_change,
    null_count = 0 and (negative_count = 0 or coalesce(allows_negative, false)) as passed
from loads
left join dataset_catalog using (dataset)
