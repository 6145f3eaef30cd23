-- Every step of the walk up from each territory, with the codes visited so far, topmost first.
with recursive walk as (
    select territory_code, territory_code as reached, parent_code, [territory_code] as visited
    from territories
    union all
    select
        walk.territory_code, above.territory_code, above.parent_code,
        list_prepend(above.territory_code, visited)
    from walk
    join territories as above on above.territory_code = walk.parent_code
    where not list_contains(visited, above.territory_code)
)
select * from walk
