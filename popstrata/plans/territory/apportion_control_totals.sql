-- uses: control_totals, estimates
with localities as materialized (
    select * from estimates join territories on territory_code = Cod_UF
),
members as (
    select
        Cod_UF, Ano, parent_code,
        floor(Populacao)::bigint as Populacao, floor(control_total)::bigint as control_total
    from localities
    join control_totals using (parent_code, Ano)
    where Populacao < 1e12 and control_total < 1e12
),
quotas as (
    select
        *,
        sum(Populacao) over (partition by parent_code, Ano) as weights,
        control_total::hugeint * Populacao // weights as whole,
        control_total::hugeint * Populacao % weights as remainder
    from members
    qualify weights > 0
)
select
    Cod_UF, Ano, parent_code, Populacao, control_total,
    (whole + (
        row_number() over (district order by remainder desc, Cod_UF)
        <= control_total - sum(whole) over district
    )::int)::bigint as adjusted
from quotas
window district as (partition by parent_code, Ano)
