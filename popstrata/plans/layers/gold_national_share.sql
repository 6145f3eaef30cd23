-- Going through text rounds a double's shortest decimal form, so 1.005 gives 1.01.
-- uses: silver_transform
select
    * exclude (pct),
    coalesce(try_cast(pct::varchar as decimal(18, 2))::double, pct) as Percentual_nacional
from (
    select
        *, sum(Populacao) over (partition by Ano) as Total_Brasil,
        Populacao / nullif(Total_Brasil, 0) * 100 as pct
    from silver_transform
)
