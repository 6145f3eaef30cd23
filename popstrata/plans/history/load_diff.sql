-- uses: indicator_cells
with loads as (
    select *, lag(loaded_at) over (partition by dataset order by loaded_at) as previous_load
    from (select distinct dataset, loaded_at from indicadores_raw)
    qualify previous_load is not null
),
cells as (
    select
        dataset, loaded_at as taken_at, [d1c, d2n, d3c, d4c] as cell,
        max(number) filter (isfinite(number)) as figure
    from indicator_cells
    where v <> 'Valor'
    group by all
),
earlier as (select * from loads join cells using (dataset) where taken_at = previous_load),
later as (select * from loads join cells using (dataset) where taken_at = loaded_at)
select
    dataset, loaded_at,
    cell[1] as Cod_UF, cell[2] as Ano, cell[3] as Cod_Variavel, cell[4] as Cod_Categoria,
    case
        when earlier.taken_at is null then 'inserted'
        when later.taken_at is null then 'deleted'
        else 'updated'
    end as change_kind,
    earlier.figure as old_value, later.figure as new_value
from earlier
full join later using (dataset, loaded_at, cell)
where change_kind <> 'updated' or old_value is distinct from new_value
