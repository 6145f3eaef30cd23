-- uses: intact_responses, response_cells
select request_path, ordinal, response_id, run_date, D1C, D1N, D2C, D2N, D3C, D3N, MC, MN, NC, NN, V
from response_cells
where response_id in (
    select response_id
    from intact_responses
    where http_status = 200 and len(objects) > 0
    qualify row_number() over (
        partition by request_path order by run_date desc, fetched_at desc, response_id desc
    ) = 1
)
