-- Applies the years of change one after the other to all amounts.
-- uses: estimates
with recursive shares as (
    select effective_year, old_code, new_code, max(share_bp) as share
    from boundary_changes
    where effective_year is not null and old_code <> new_code and share_bp > 0
    group by all
),
departures as (
    select
        dense_rank() over (order by effective_year) as step, effective_year, old_code,
        greatest(sum(share), 10000) as whole,
        list_append(
            list({'code': new_code, 'share': share}),
            {'code': old_code, 'share': whole - sum(share)}
        ) as targets
    from shares
    group by effective_year, old_code
),
held as (
    select 0 as done, Cod_UF, Ano, Populacao as amount from estimates
    union all
    select done + 1, target.code, Ano, sum(amount * target.share / whole)
    from (
        select
            done, Ano, amount, coalesce(whole, 1) as whole,
            unnest(coalesce(targets, [{'code': Cod_UF, 'share': 1}])) as target
        from held
        left join departures on step = done + 1 and old_code = Cod_UF and effective_year > Ano::int
        where done < (select max(step) from departures)
    )
    group by all
)
select Cod_UF, Ano, amount as rebased_population
from held
where amount > 0 and done = (select coalesce(max(step), 0) from departures)
