-- Per approved contract: deployed assets, priced lines and their range, billing since 2026-01-01, last invoice.
with latest as (
    select trim(asset_id) as asset_id, trim(contract_id) as contract_id, upper(trim(direction)) as direction
    from movements where asset_id is not null
    qualify row_number() over (partition by trim(asset_id)
                               order by moved_on desc nulls last, seq desc nulls last, row_id desc) = 1
),
ac as (select trim(contract_id) as contract_id from contracts where trim(status) = '3'),
dep as (select contract_id, count(*) as n from latest where direction = 'E' group by contract_id),
pl as (select trim(contract_id) as contract_id, count(*) as n, min(unit_price) as mn, max(unit_price) as mx
       from price_lines where unit_price is not null group by 1),
bl as (select trim(contract_id) as contract_id, sum(amount) as s from invoices
       where issued_on >= date '2026-01-01' group by 1),
li as (select trim(contract_id) as contract_id, max(issued_on) as d from invoices group by 1)
select ac.contract_id,
       cast(coalesce(dep.n, 0) as bigint) as assets,
       cast(coalesce(pl.n, 0) as bigint) as priced_lines,
       pl.mn as min_price, pl.mx as max_price,
       cast(coalesce(bl.s, 0) as decimal(28,2)) as billed,
       li.d as last_invoice_on
from ac
left join dep on dep.contract_id = ac.contract_id
left join pl on pl.contract_id = ac.contract_id
left join bl on bl.contract_id = ac.contract_id
left join li on li.contract_id = ac.contract_id
