select
    make_timestamp(epoch_us(published_at))::date as published_day,
    coalesce(nullif(left(d1c, 1), ''), 'unknown') as Cod_Regiao,
    count(*) as revision_count,
    count(*) filter (change_type = 'delete') as delete_count,
    count(*) filter (delay_seconds > 24 * 3600) as late_count,
    floor(max(delay_seconds))::bigint as max_delay_seconds
from (
    select distinct *, (epoch_us(received_at) - epoch_us(published_at)) / 1e6 as delay_seconds
    from populacao_revisions
)
group by all
