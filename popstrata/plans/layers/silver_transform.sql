-- uses: population_cells
select
    d1c as Cod_UF, d1n as UF, d2n as Ano, d3c as Cod_Variavel, d3n as Variavel,
    mc as Cod_Unidade_Medida, mn as Unidade_Medida,
    nc as Cod_Nivel_Territorial, nn as Nivel_Territorial, number as Populacao
from population_cells
where v <> 'Valor'
