-- uses: indicator_cells
select
    dataset,
    (dense_rank() over (partition by dataset order by loaded_at) - 1)::int as version_number,
    loaded_at,
    d1c as Cod_UF, d2n as Ano, d3c as Cod_Variavel, d4c as Cod_Categoria, number as Valor
from indicator_cells
where loaded_at <= timestamptz '2025-05-10 00:00:00+00'
qualify loaded_at = max(loaded_at) over (partition by dataset) and v <> 'Valor'
