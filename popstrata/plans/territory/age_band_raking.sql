-- uses: current_cells, estimates
with recursive bands as (
    select d1c as code, d2n as counted_in, d4c as age_band, max(number) as people
    from current_cells
    where dataset = 'faixas_etarias' and isfinite(number) and number > 0
    group by all
),
counted as materialized (
    select *
    from bands
    join estimates on Cod_UF = code and Ano = '2024' and Populacao > 0
    join territories on territory_code = Cod_UF
    where counted_in = '2020'
),
fitted as (
    select
        0 as step, Cod_UF, counted.age_band, parent_code,
        projected.people as band_target, Populacao as own_target, counted.people
    from counted
    join bands as projected
        on projected.code = parent_code and projected.age_band = counted.age_band
    where projected.counted_in = '2024'
    union all
    select
        step + 1, Cod_UF, age_band, parent_code, band_target, own_target,
        people * if(
            step % 2 = 0,
            band_target / sum(people) over (partition by parent_code, age_band),
            own_target / sum(people) over (partition by Cod_UF)
        )
    from fitted
    where step < 20
)
select Cod_UF, age_band, parent_code, people from fitted where step = 20
