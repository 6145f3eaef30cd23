with filings as (
    select
        *,
        case
            when effective_year is null or old_code is null or new_code is null or share_bp is null
                then 'incomplete'
            when old_code = new_code or share_bp <= 0 then 'no_move'
            when row_number() over same_move > 1 then 'repeat'
        end as left_out
    from boundary_changes
    window same_move as (
        partition by effective_year, old_code, new_code order by share_bp desc, change_id
    )
)
select
    change_id, effective_year, old_code, new_code, share_bp,
    case
        when left_out is null
        then sum(share_bp) over (partition by effective_year, old_code, left_out)
    end::bigint as leaving_bp,
    case
        when left_out is not null then left_out
        when leaving_bp > 10000 then 'over_allocated'
        when leaving_bp < 10000 and change_kind in ('recode', 'merge', 'split')
            then 'under_allocated'
        else 'ok'
    end as finding
from filings
