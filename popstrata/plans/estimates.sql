-- The greatest finite, non-negative population of each territory and four-digit year.
-- uses: population_cells
select d1c as Cod_UF, d2n as Ano, max(number) as Populacao
from population_cells
where d1c is not null and regexp_full_match(d2n, '[0-9]{4}') and isfinite(number) and number >= 0
group by all
