-- uses: extracted_cells, medallion_full_run
select table_name, Ano, count(*) as row_count, sum(Populacao) as population_sum, attempt
from (
    select 'bronze' as table_name, Ano, Populacao, 1 as attempt from extracted_cells where is_newest
    union all
    select 'silver', Ano, Populacao, 1 from extracted_cells where is_newest and is_data
    union all
    select gold_table, Ano, Populacao, 2 from medallion_full_run
)
group by all
