-- uses: estimates
with jumps as (
    select *, lag(Ano) over series as previous_year, lag(Populacao) over series as previous_value
    from estimates
    window
        series as (partition by Cod_UF order by Ano),
        earlier as (partition by Cod_UF order by Ano rows between 2 preceding and 1 preceding),
        later as (partition by Cod_UF order by Ano rows between current row and 1 following)
    qualify count(*) over earlier = 2 and count(*) over later = 2 and (
        min(Populacao) over later > 1.2 * max(Populacao) over earlier
        or 1.2 * max(Populacao) over later < min(Populacao) over earlier
    )
)
select
    Cod_UF, Ano, previous_value, Populacao,
    (
        select min(effective_year)
        from boundary_changes
        where Cod_UF in (old_code, new_code)
            and effective_year between try_cast(previous_year as int) + 1 and try_cast(Ano as int)
    ) as change_year
from jumps
