with frequencies as (
    select dataset, column_name, cell, count(*) as times
    from indicadores_raw
    unpivot include nulls (
        cell for column_name in (d1c, d1n, d2c, d2n, d3c, d3n, d4c, d4n, mc, mn, nc, nn, v)
    )
    group by all
)
select
    dataset, column_name,
    sum(times)::bigint as row_count,
    sum(if(cell is null, times, 0))::bigint as null_count,
    sum(if(trim(cell, ' ') = '', times, 0))::bigint as blank_count,
    count(cell) as distinct_count,
    max(length(cell))::int as max_length,
    first(cell order by times desc, cell) filter (cell is not null) as top_value,
    max(times) filter (cell is not null) as top_count
from frequencies
group by all
