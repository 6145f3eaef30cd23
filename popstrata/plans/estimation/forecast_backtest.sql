-- uses: estimates
with trends as (
    select
        Cod_UF,
        regr_slope(ln(Populacao), Ano::int) as slope,
        avg(Ano::int) as mean_year,
        avg(ln(Populacao)) as mean_log,
        arg_max(Populacao, Ano) as latest
    from estimates
    where Populacao > 0 and Ano between '2010' and '2019'
    group by Cod_UF
    having count(*) >= 5 and max(Ano) = '2019'
),
errors as (
    select
        list_max([
            lowest for lowest in [0, 5000, 10000, 20000, 50000, 100000, 500000] if lowest <= latest
        ]) as size_class,
        Ano::int - 2019 as years_ahead,
        100 * (exp(mean_log + slope * (Ano::int - mean_year)) / Populacao - 1) as missed_by,
        100 * (latest / Populacao - 1) as moved_by
    from trends
    join estimates using (Cod_UF)
    where Populacao > 0 and Ano between '2020' and '2024'
)
select
    size_class, years_ahead, count(*) as territory_count, avg(missed_by) as bias_pct,
    avg(abs(missed_by)) as error_pct, avg(abs(moved_by)) as no_change_error_pct
from errors
group by all
