-- The facts of the star schema with their dimensions, but for the keys, whose values are free.
-- uses: current_cells
with used as (
    select
        *,
        count(d3n) over (partition by dataset, d3c, d4c, d3n) as variable_uses,
        count(d4n) over (partition by dataset, d3c, d4c, d4n) as category_uses,
        count(mn) over (partition by dataset, d3c, d4c, mn) as unit_uses
    from current_cells
    join dataset_catalog using (dataset)
    where is_enabled and isfinite(number) and d1c is not null and regexp_full_match(d2n, '[0-9]{4}')
),
labelled as (
    select
        dataset, d3c as Cod_Variavel, d4c as Cod_Categoria, d1c as Cod_UF, d2n as Ano, number,
        first_value(d3n) over (measure order by variable_uses desc, d3n) as Variavel,
        first_value(d4n) over (measure order by category_uses desc, d4n) as Categoria,
        first_value(mn) over (measure order by unit_uses desc, mn) as Unidade_Medida
    from used
    window measure as (partition by dataset, d3c, d4c)
)
select
    dataset, Cod_Variavel, Cod_Categoria, Cod_UF, Ano, max(number) as Valor,
    Variavel, Categoria, Unidade_Medida, territory_name, state_name, region_name
from labelled
left join territories on territory_code = Cod_UF
left join federal_units on state_code = left(Cod_UF, 2)
group by all
