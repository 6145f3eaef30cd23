-- uses: current_cells
select
    dataset || '_silver' as silver_table,
    d1c as Cod_UF, d1n as UF, d2n as Ano, d3c as Cod_Variavel, d3n as Variavel,
    d4c as Cod_Categoria, d4n as Categoria, mc as Cod_Unidade_Medida, mn as Unidade_Medida,
    nc as Cod_Nivel_Territorial, nn as Nivel_Territorial, number as Valor
from current_cells
join dataset_catalog using (dataset)
where is_enabled and v <> 'Valor'
