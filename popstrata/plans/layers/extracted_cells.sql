-- The Bronze rows of each extraction, with what Silver and the gate make of them.
-- uses: response_cells
select
    run_date, D1C as Cod_UF, D1N as UF, D2N as Ano,
    case
        when regexp_full_match(v, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\s*')
        then try_cast(v as double)
    end as Populacao,
    coalesce(V <> 'Valor', false) as is_data,
    is_data and (UF is null or Ano is null) as has_null_key,
    is_data and coalesce(Populacao < 0, false) as is_negative,
    run_date = (select max(run_date) from api_responses) as is_newest
from response_cells
