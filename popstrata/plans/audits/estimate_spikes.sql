-- uses: estimates
select
    *,
    lag(Populacao) over series as previous_value,
    lead(Populacao) over series as next_value,
    case
        when Populacao > 3 * previous_value and Populacao > 3 * next_value then 'high'
        when 3 * Populacao < previous_value and 3 * Populacao < next_value then 'low'
    end as direction
from estimates
window series as (partition by Cod_UF order by Ano)
qualify direction is not null
