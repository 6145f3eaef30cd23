-- Compares every name with every territory. DuckDB's levenshtein counts bytes, so it only narrows
-- the field, and the single edit is then looked for code point by code point.
with names as (
    select
        d1n as raw_name, count(*) as cell_count,
        trim(regexp_replace(lower(strip_accents(d1n)), ' +', ' ', 'g'), ' ') as a
    from indicadores_raw
    where d1c is null and d1n is not null
    group by d1n
),
listed as (
    select
        territory_code,
        trim(regexp_replace(lower(strip_accents(territory_name)), ' +', ' ', 'g'), ' ') as b
    from territories
),
near as materialized (
    select * from names
    join listed on abs(length(a) - length(b)) <= 1
    where levenshtein(a, b) <= 4
),
closest as (
    select raw_name, territory_code, (a <> b)::int as edit_distance
    from near
    where list_bool_or([
        left(a, i) = left(b, i) and (
            substr(a, i + 2) in (substr(b, i + 1), substr(b, i + 2))
            or substr(a, i + 1) = substr(b, i + 2)
        )
        for i in range(length(a) + 1)
    ])
    qualify rank() over (partition by raw_name order by edit_distance) = 1
)
select
    raw_name, cell_count, edit_distance,
    count(territory_code) as match_count,
    if(match_count = 1, min(territory_code), null) as territory_code
from names
left join closest using (raw_name)
group by raw_name, cell_count, edit_distance
