-- Going through text rounds a double's shortest decimal form, so 1.005 gives 1.01.
-- uses: silver_transform
with means as (
    select
        Ano, left(Cod_UF, 1) as Cod_Regiao, UF, Populacao,
        avg(Populacao) over (partition by Ano, left(Cod_UF, 1)) as mean
    from silver_transform
),
gaps as (
    select
        * exclude (mean),
        coalesce(try_cast(mean::varchar as decimal(18, 2))::double, mean) as Media_Regional_Ano,
        Populacao - Media_Regional_Ano as gap
    from means
)
select
    * exclude (gap),
    coalesce(try_cast(gap::varchar as decimal(18, 2))::double, gap) as Diferenca_da_Media
from gaps
