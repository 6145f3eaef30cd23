-- The years with any estimate, each with the one before it.
-- uses: estimates
select Ano, lag(Ano) over (order by Ano) as previous_year
from (select distinct Ano from estimates)
