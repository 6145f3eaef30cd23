-- The published population of each district and year.
-- uses: current_cells
select d1c as parent_code, d2n as Ano, max(number) as control_total
from current_cells
where dataset = 'totais_controle' and d1c is not null and regexp_full_match(d2n, '[0-9]{4}')
    and isfinite(number) and number >= 0
group by all
