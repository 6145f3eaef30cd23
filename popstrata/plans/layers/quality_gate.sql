-- uses: silver_transform
select
    count(*) as row_count,
    count(*) filter (UF is null or Ano is null) as null_count,
    count(*) filter (Populacao < 0) as negative_count,
    null_count = 0 and negative_count = 0 as passed
from silver_transform
