-- uses: silver_transform
with spellings as (
    select
        Cod_UF, UF, count(*) as times,
        row_number() over (partition by Cod_UF order by count(*) desc, UF) as place
    from silver_transform
    where Cod_UF is not null and UF is not null
    group by Cod_UF, UF
)
select
    Cod_UF, count(*) as spelling_count,
    min(UF) filter (place = 1) as usual_name,
    (sum(times) filter (place > 1))::bigint as deviating_rows,
    territory_name
from spellings
left join territories on territory_code = Cod_UF
group by all
having count(*) > 1
