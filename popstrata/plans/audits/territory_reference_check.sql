select
    dataset, loaded_at, d1c as Cod_UF, d1n as UF, d2n as Ano,
    territory_name, parent_code, state_name,
    case
        when d1c is null then 'no_code'
        when d1c = '0' then 'country'
        when territory_code is null then 'unknown_code'
        when d1n is null or territory_name is null then 'no_name'
        when d1n <> territory_name then 'name_differs'
        else 'ok'
    end as finding
from indicadores_raw
left join territories on territory_code = d1c
left join federal_units on state_code = left(d1c, 2)
where v <> 'Valor'
