-- uses: estimates
select
    Ano, Cod_UF, left(Cod_UF, 1) as Cod_Regiao, Populacao,
    median(Populacao) over in_region as regional_median,
    Populacao - regional_median as median_gap,
    100 * (rank() over (in_region order by Populacao) - 1) / count(*) over in_region as pct_smaller
from estimates
window in_region as (partition by Ano, left(Cod_UF, 1))
