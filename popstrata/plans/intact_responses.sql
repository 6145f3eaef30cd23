-- The responses whose body is one complete JSON array of objects, with those objects.
select *
from (
    select *, json_extract(content, '$[*]') as objects
    from (select *, case when json_valid(body) then body end as content from api_responses)
    where json_type(content) = 'ARRAY'
)
where len([o for o in objects if json_type(o) = 'OBJECT']) = len(objects)
