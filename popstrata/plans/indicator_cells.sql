-- Raw indicator rows, with their value read as a number where it is one.
select
    *,
    case
        when regexp_full_match(v, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\s*')
        then try_cast(v as double)
    end as number
from indicadores_raw
