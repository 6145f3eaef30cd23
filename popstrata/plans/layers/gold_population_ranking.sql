-- uses: silver_transform
select
    Ano, (rank() over (partition by Ano order by Populacao desc nulls last))::int as Ranking,
    UF, Populacao, Unidade_Medida
from silver_transform
qualify Ranking <= 10
