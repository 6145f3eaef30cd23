-- uses: estimates
with sizes as (
    select
        Ano, nullif(Populacao, 0) as people,
        people / sum(Populacao) over (partition by Ano) as weight,
        nullif(avg(Populacao) over (partition by Ano, left(Cod_UF, 2)), 0) as state_mean,
        avg(Populacao) over (partition by Ano) as mean
    from estimates
)
select
    Ano,
    sum(weight * ln(people / mean)) as theil,
    sum(weight * ln(state_mean / mean)) as between_states,
    sum(weight * ln(people / state_mean)) as within_states
from sizes
group by Ano
