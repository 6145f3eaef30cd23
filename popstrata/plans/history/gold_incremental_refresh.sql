-- uses: silver_upsert_revisions, valid_revisions
select
    Cod_UF, Ano, Populacao, Total_Brasil,
    coalesce(try_cast(pct::varchar as decimal(18, 2))::double, pct) as Percentual_nacional,
    Ano in (select Ano from valid_revisions) as is_refreshed
from (
    select
        *, sum(Populacao) over (partition by Ano) as Total_Brasil,
        Populacao / nullif(Total_Brasil, 0) * 100 as pct
    from silver_upsert_revisions
)
