-- uses: estimates
with states as (
    select Ano, state_code, state_name, region_name, region_code, sum(Populacao) as Populacao
    from estimates
    join federal_units on state_code = left(Cod_UF, 2)
    group by all
),
figures as (
    select
        *,
        (rank() over (partition by Ano order by Populacao desc))::int as Ranking,
        Populacao / nullif(sum(Populacao) over (partition by Ano), 0) * 100 as pct,
        avg(Populacao) over (partition by Ano, region_code) as mean,
        coalesce(try_cast(mean::varchar as decimal(18, 2))::double, mean) as Media_Regional_Ano,
        Populacao - Media_Regional_Ano as gap
    from states
)
select
    Ano, state_code, state_name, region_name, Populacao, Ranking,
    coalesce(try_cast(pct::varchar as decimal(18, 2))::double, pct) as Percentual_nacional,
    Media_Regional_Ano,
    coalesce(try_cast(gap::varchar as decimal(18, 2))::double, gap) as Diferenca_da_Media
from figures
