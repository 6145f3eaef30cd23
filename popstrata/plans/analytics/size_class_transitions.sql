-- uses: estimates, published_years
with classed as (
    select
        Cod_UF, Ano as estimated_for, Populacao,
        list_max([
            lowest for lowest in [0, 5000, 10000, 20000, 50000, 100000, 500000]
            if lowest <= Populacao
        ]) as size_class
    from estimates
),
earlier as (select * from published_years join classed on estimated_for = previous_year),
later as (select * from published_years join classed on estimated_for = Ano)
select
    Ano, previous_year,
    coalesce(earlier.size_class, -1) as from_class,
    coalesce(later.size_class, -1) as to_class,
    count(*) as territory_count,
    sum(coalesce(later.Populacao, 0) - coalesce(earlier.Populacao, 0)) as people_change
from earlier
full join later using (Ano, previous_year, Cod_UF)
where previous_year is not null
group by all
