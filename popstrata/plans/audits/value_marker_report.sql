-- uses: indicator_cells
select
    dataset,
    case
        when v is null then 'null'
        when v = 'Valor' then 'header'
        when isfinite(number) then 'number'
        when trim(v, ' ') = '' then 'blank'
        when trim(v, ' ') = '-' then 'nil'
        when trim(v, ' ') = '..' then 'not_applicable'
        when trim(v, ' ') = '...' then 'not_available'
        when trim(v, ' ') = 'X' then 'withheld'
        else 'garbled'
    end as value_kind,
    count(*) as cell_count,
    count(distinct d1c) as territory_count,
    100 * count(*) / sum(count(*)) over (partition by dataset) as cell_pct
from indicator_cells
group by dataset, value_kind
