-- uses: estimates, silver_upsert_revisions
with figures as (
    select Cod_UF, Ano, estimates.Populacao as was, corrected.Populacao as became
    from estimates
    full join silver_upsert_revisions as corrected using (Cod_UF, Ano)
)
select
    Ano, left(Cod_UF, 2) as state_code,
    count(*) filter (was is distinct from became) as changed_count,
    coalesce(sum(was), 0) as original_sum,
    coalesce(sum(became) filter (was is null), 0) as inserted_people,
    coalesce(sum(became - was), 0) as updated_people,
    coalesce(sum(-was) filter (became is null), 0) as deleted_people,
    coalesce(sum(became), 0) as corrected_sum
from figures
group by all
having changed_count > 0
