-- uses: estimates
with points as (select Cod_UF, Ano::int as x, Populacao as y from estimates),
wanted as (
    select Cod_UF, unnest(generate_series(min(x), max(x))) as x from points group by Cod_UF
)
select
    wanted.Cod_UF, lpad(wanted.x::varchar, 4, '0') as Ano,
    if(a.x = b.x, a.y, a.y + (b.y - a.y) * (wanted.x - a.x) / (b.x - a.x)) as Populacao,
    a.x <> b.x as is_filled
from wanted
asof join points as a on a.Cod_UF = wanted.Cod_UF and wanted.x >= a.x
asof join points as b on b.Cod_UF = wanted.Cod_UF and wanted.x <= b.x
