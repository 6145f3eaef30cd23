-- uses: silver_transform
select
    Cod_UF, Ano, Cod_Variavel,
    count(*) as row_count,
    count(distinct Populacao) filter (isfinite(Populacao)) as distinct_values,
    min(Populacao) filter (isfinite(Populacao)) as min_value,
    max(Populacao) filter (isfinite(Populacao)) as max_value,
    distinct_values > 1 as is_conflict
from silver_transform
where Cod_UF is not null and Ano is not null and Cod_Variavel is not null
group by Cod_UF, Ano, Cod_Variavel
having count(*) > 1
