-- uses: estimates, published_years
select
    Cod_UF, min(Ano) as first_missing, max(Ano) as last_missing, count(*)::int as missing_years
from (
    select Cod_UF, Ano as earlier, lead(Ano) over (partition by Cod_UF order by Ano) as later
    from estimates
)
join published_years on Ano > earlier and Ano < later
group by Cod_UF, earlier
