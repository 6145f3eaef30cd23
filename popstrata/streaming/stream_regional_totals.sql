-- uses: silver_upsert_revisions
select
    * exclude (mean),
    coalesce(try_cast(mean::varchar as decimal(18, 2))::double, mean) as Media_Regional_Ano
from (
    select
        Ano, left(Cod_UF, 1) as Cod_Regiao, count(*) as territory_count,
        sum(Populacao) as population_sum, avg(Populacao) as mean
    from silver_upsert_revisions
    group by all
)
