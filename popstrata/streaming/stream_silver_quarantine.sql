-- uses: silver_quarantine
select
    Ano, verdict, count(*) as row_count,
    sum(Populacao) filter (isfinite(Populacao)) as population_sum
from silver_quarantine
group by all
