-- Per portfolio line: months out, remaining term and backlog at 2026-09-30.
with latest as (
    select trim(asset_id) as asset_id, trim(contract_id) as contract_id,
           upper(trim(direction)) as direction, plan
    from movements where asset_id is not null
    qualify row_number() over (partition by trim(asset_id)
                               order by moved_on desc nulls last, seq desc nulls last, row_id desc) = 1
),
m as (
    select trim(asset_id) as asset_id, upper(trim(direction)) as direction, moved_on, seq, row_id
    from movements where asset_id is not null
),
fd as (
    select f.asset_id, coalesce(f.fs, l.moved_on) as first_sent_on
    from (select asset_id, min(case when direction = 'E' then moved_on end) as fs from m group by asset_id) f
    join (select asset_id, moved_on from m
          qualify row_number() over (partition by asset_id
                                     order by moved_on desc nulls last, seq desc nulls last, row_id desc) = 1) l
      on l.asset_id = f.asset_id
),
ac as (select trim(contract_id) as contract_id from contracts where trim(status) = '3'),
dep as (
    select l.asset_id, l.contract_id, trim(a.product_id) as product_id, l.plan
    from latest l
    join ac on ac.contract_id = l.contract_id
    join assets a on trim(a.asset_id) = l.asset_id and not coalesce(upper(a.status) like '%INATIV%', false)
    where l.direction = 'E'
),
pl as (
    select d.asset_id, d.contract_id,
           cast(case when p.row_id is null then 0 else p.unit_price end as decimal(18,2)) as unit_price
    from dep d
    left join price_lines p on trim(p.contract_id) = d.contract_id and trim(p.product_id) = d.product_id
                           and coalesce(p.plan, '') = coalesce(d.plan, '')
),
terms as (
    select trim(contract_number) as contract_id, period_months from crm_contracts
    where contract_number is not null
    qualify row_number() over (partition by trim(contract_number) order by id) = 1
),
bl as (
    select pl.asset_id, pl.contract_id, pl.unit_price, t.period_months as term_months,
           cast((year(date '2026-09-30') - year(fd.first_sent_on)) * 12
                + (month(date '2026-09-30') - month(fd.first_sent_on)) as integer) as months_out
    from pl left join fd on fd.asset_id = pl.asset_id left join terms t on t.contract_id = pl.contract_id
),
lines as (
    select asset_id, contract_id, unit_price, term_months, months_out,
           case when term_months is null or months_out is null then null
                else cast(greatest(0, term_months - months_out) as integer) end as remaining
    from bl
),
out as (
    select asset_id, contract_id, unit_price, term_months, months_out, remaining,
           cast(case when remaining is null then null else unit_price * greatest(1, remaining) end as decimal(28,2))
               as backlog,
           coalesce(remaining = 0, false) as expired
    from lines
)
select * from out
