-- uses: category_share
with cells as (
    select
        *,
        Valor > 0 and Valor < 10 as is_small,
        count(*) filter (is_small) over breakdown = 1
            or coalesce(avg(Valor) filter (is_small) over breakdown <= 1, false)
            or coalesce(avg(Valor) filter (is_small) over breakdown >= 9, false) as needs_cover,
        min(Valor) filter (Valor >= 10) over breakdown as cover
    from category_share
    where dataset in ('faixas_etarias', 'empregos')
    window breakdown as (partition by dataset, Cod_UF, Ano, Cod_Variavel)
),
decided as (
    select *, is_small or (needs_cover and Valor is not distinct from cover) as is_withheld
    from cells
)
select
    dataset, Cod_UF, Ano, Cod_Variavel, Cod_Categoria,
    if(is_withheld, null, Valor) as Valor, if(is_withheld, 'withheld', 'published') as status,
    if(needs_cover and cover is null, null, category_total) as category_total
from decided
