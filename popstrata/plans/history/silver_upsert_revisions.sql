-- uses: estimates, winning_revisions
select
    Cod_UF, Ano, coalesce(winner.Populacao, estimates.Populacao) as Populacao, revision_id,
    case
        when revision_id is null then 'original'
        when estimates.Populacao is null then 'inserted'
        else 'updated'
    end as origin
from estimates
full join winning_revisions as winner using (Cod_UF, Ano)
where revision_id is null or winner.Populacao is not null
