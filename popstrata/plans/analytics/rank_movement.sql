-- uses: estimates, published_years
with ranked as (
    select *, rank() over (partition by Ano order by Populacao desc) as Ranking
    from estimates
    join published_years using (Ano)
)
select
    later.Ano, later.Cod_UF, later.Populacao, later.Ranking,
    earlier.Ranking as previous_ranking,
    earlier.Ranking - later.Ranking as places_gained,
    case
        when later.Ranking <= 10 and earlier.Ranking <= 10 then 'stayed'
        when later.Ranking <= 10 then 'entered'
        when earlier.Ranking <= 10 then 'left'
        else 'outside'
    end as top_ten_move
from ranked as later
left join ranked as earlier on earlier.Cod_UF = later.Cod_UF and earlier.Ano = later.previous_year
