-- Going through text rounds a double's shortest decimal form, so 1.005 gives 1.01.
-- uses: silver_quarantine
with measured as (
    select
        Ano, UF, Populacao,
        rank() over (partition by Ano order by Populacao desc) as place,
        sum(Populacao) over (partition by Ano) as total,
        Populacao / nullif(total, 0) * 100 as pct,
        avg(Populacao) over (partition by Ano, left(Cod_UF, 1)) as exact_mean,
        coalesce(try_cast(exact_mean::varchar as decimal(18, 2))::double, exact_mean) as mean,
        Populacao - mean as gap
    from silver_quarantine
    where verdict = 'accepted'
)
select
    'ranking' as gold_table, Ano, UF, Populacao,
    null::double as group_figure, place::double as gold_figure
from measured
where place <= 10
union all
select
    'share', Ano, UF, Populacao,
    total, coalesce(try_cast(pct::varchar as decimal(18, 2))::double, pct)
from measured
union all
select
    'regional', Ano, UF, Populacao,
    mean, coalesce(try_cast(gap::varchar as decimal(18, 2))::double, gap)
from measured
