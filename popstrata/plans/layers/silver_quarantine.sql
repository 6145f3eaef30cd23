-- uses: population_cells
select
    d1c as Cod_UF, d1n as UF, d2n as Ano, v as raw_value, number as Populacao,
    case
        when d1n is null or d2n is null then 'null_key'
        when number is null or not isfinite(number) then 'no_number'
        when number < 0 then 'negative'
        else 'accepted'
    end as verdict
from population_cells
where v <> 'Valor'
