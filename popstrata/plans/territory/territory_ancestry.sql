-- uses: register_walks
select
    territory_code, reached as top_code, (len(visited) - 1)::int as depth,
    array_to_string(visited, '/') as code_path,
    case
        when parent_code is null then 'root'
        when list_contains(visited, parent_code) then 'cycle'
        else 'orphan'
    end as walk_end
from register_walks
qualify len(visited) = max(len(visited)) over (partition by territory_code)
