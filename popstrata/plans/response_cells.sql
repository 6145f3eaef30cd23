-- Every object of every intact response, with its place and its known keys as text.
-- uses: intact_responses
select
    response_id, run_date, request_path, ordinal::int as ordinal, cell,
    cell ->> 'D1C' as D1C,
    cell ->> 'D1N' as D1N,
    cell ->> 'D2C' as D2C,
    cell ->> 'D2N' as D2N,
    cell ->> 'D3C' as D3C,
    cell ->> 'D3N' as D3N,
    cell ->> 'MC' as MC,
    cell ->> 'MN' as MN,
    cell ->> 'NC' as NC,
    cell ->> 'NN' as NN,
    cell ->> 'V' as V
from (
    select
        response_id, run_date, request_path,
        unnest(objects) as cell, generate_subscripts(objects, 1) as ordinal
    from intact_responses
)
