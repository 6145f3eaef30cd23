-- uses: gold_national_share
select
    row_number() over (
        order by Percentual_nacional desc nulls last, Populacao desc nulls last,
            Ano nulls last, Cod_UF nulls last
    ) as row_position,
    Percentual_nacional, Populacao, Ano, Cod_UF
from gold_national_share
