-- uses: current_cells, estimates
with counts as (
    select dataset, d3c as Cod_Variavel, d1c as Cod_UF, d2n as Ano, max(number) as Valor
    from current_cells
    where dataset in ('nascimentos', 'obitos', 'matriculas', 'domicilios', 'empregos')
        and isfinite(number) and d1c is not null and d3c is not null and d4c is null
        and regexp_full_match(d2n, '[0-9]{4}')
    group by all
)
select
    counts.*, estimates.Ano as estimate_year, Populacao,
    1000 * Valor / nullif(Populacao, 0) as per_thousand
from counts
asof left join estimates on counts.Cod_UF = estimates.Cod_UF and counts.Ano >= estimates.Ano
