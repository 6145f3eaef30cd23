-- uses: response_audit
select
    to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) as fetched_hour,
    count(*) filter (outcome = 'ok') as ok_count,
    count(*) filter (outcome = 'empty') as empty_count,
    count(*) filter (outcome = 'malformed') as malformed_count,
    count(*) filter (outcome = 'http_error') as http_error_count,
    count(*) filter (outcome = 'no_answer') as no_answer_count,
    coalesce(sum(data_rows), 0)::bigint as data_rows
from response_audit
join api_responses using (response_id)
group by all
