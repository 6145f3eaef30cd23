-- uses: indicator_cells, quality_gate_per_load
with restored as (
    select
        dataset, loaded_at,
        (rank() over (partition by dataset order by loaded_at desc) - 1)::int as versions_undone
    from quality_gate_per_load
    qualify loaded_at = max(if(passed, loaded_at, null)) over (partition by dataset)
)
select
    restored.*,
    d1c as Cod_UF, d2n as Ano, d3c as Cod_Variavel, d4c as Cod_Categoria, number as Valor
from restored
join indicator_cells using (dataset, loaded_at)
where v <> 'Valor'
