-- uses: gold_regional_gap
select
    (row_number() over (
        order by Ano desc nulls last, Diferenca_da_Media desc nulls last,
            UF nulls last, Cod_Regiao nulls last, Populacao nulls last
    ))::int as row_position,
    *
from gold_regional_gap
qualify row_position <= 20
