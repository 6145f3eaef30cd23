-- uses: extracted_cells
with silver as (
    select
        *,
        rank() over (partition by Ano order by Populacao desc nulls last) as place,
        Populacao / nullif(sum(Populacao) over (partition by Ano), 0) * 100 as pct,
        avg(Populacao) over (partition by Ano, left(Cod_UF, 1)) as mean,
        Populacao - coalesce(try_cast(mean::varchar as decimal(18, 2))::double, mean) as gap
    from extracted_cells
    where is_newest and is_data
    qualify not bool_or(has_null_key or is_negative) over ()
)
select 'ranking' as gold_table, Ano, UF, Populacao, place::double as gold_figure
from silver
where place <= 10
union all
select 'share', Ano, UF, Populacao, coalesce(try_cast(pct::varchar as decimal(18, 2))::double, pct)
from silver
union all
select
    'regional', Ano, UF, Populacao, coalesce(try_cast(gap::varchar as decimal(18, 2))::double, gap)
from silver
