-- uses: estimates
with growth as (
    select
        *,
        Ano::int - lag(Ano::int) over series as years_apart,
        Populacao - lag(Populacao) over series as people_change,
        pow(Populacao / lag(Populacao) over series, 1 / years_apart) as growth_factor
    from estimates
    where Populacao > 0
    window series as (partition by Cod_UF order by Ano)
    qualify years_apart is not null
)
select *, exp(avg(ln(growth_factor)) over (partition by Ano, left(Cod_UF, 1))) as regional_factor
from growth
