-- uses: current_cells, estimates
with components as (
    select
        d1c, d2n,
        max(number) filter (dataset = 'nascimentos') as births,
        max(number) filter (dataset = 'obitos') as deaths,
        max(number) filter (dataset = 'saldo_migratorio') as net_migration
    from current_cells
    where dataset in ('nascimentos', 'obitos', 'saldo_migratorio')
        and d4c is null and isfinite(number) and (number >= 0 or dataset = 'saldo_migratorio')
    group by all
)
select
    closing.Cod_UF, closing.Ano, opening.Populacao as previous_value,
    births, deaths, net_migration, closing.Populacao,
    closing.Populacao - (opening.Populacao + births - deaths + net_migration) as residual
from components
join estimates as closing on closing.Cod_UF = d1c and closing.Ano = d2n
join estimates as opening
    on opening.Cod_UF = d1c and try_cast(opening.Ano as int) = try_cast(d2n as int) - 1
