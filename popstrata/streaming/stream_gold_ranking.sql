-- uses: silver_upsert_revisions
select
    Ano, Cod_UF, (rank() over (partition by Ano order by Populacao desc))::int as Ranking, Populacao
from silver_upsert_revisions
qualify Ranking <= 10
