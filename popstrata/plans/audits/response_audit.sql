-- uses: intact_responses
with counted as (
    select
        response.*,
        len(objects)::int as object_count,
        len([o for o in objects if (o ->> 'V') <> 'Valor'])::int as data_rows,
        case
            when response.http_status is null or response.body is null then 'no_answer'
            when response.http_status <> 200 then 'http_error'
            when object_count is null then 'malformed'
            when data_rows = 0 then 'empty'
            else 'ok'
        end as outcome
    from api_responses as response
    left join intact_responses using (response_id)
)
select
    response_id, run_date, request_path,
    (row_number() over (page order by fetched_at, response_id))::int as attempt,
    outcome, object_count, data_rows,
    not bool_or(outcome = 'ok') over page as needs_refetch
from counted
window page as (partition by run_date, request_path)
