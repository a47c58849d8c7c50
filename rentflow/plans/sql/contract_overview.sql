-- Per approved contract: deployed assets, price lines, their total, billing since 2026-01-01.
with latest as (
    select trim(asset_id) as asset_id, trim(contract_id) as contract_id, upper(trim(direction)) as direction
    from movements where asset_id is not null
    qualify row_number() over (partition by trim(asset_id)
                               order by moved_on desc nulls last, seq desc nulls last, row_id desc) = 1
),
ac as (select trim(contract_id) as contract_id, trim(customer_id) as customer_id from contracts where trim(status) = '3'),
names as (
    select trim(customer_id) as customer_id, customer_name from invoices where customer_id is not null
    qualify row_number() over (partition by trim(customer_id) order by row_id desc) = 1
),
dep as (select l.contract_id, count(*) as n from latest l where l.direction = 'E' group by l.contract_id),
pl as (select trim(contract_id) as contract_id, count(*) as n, sum(line_total) as s from price_lines group by 1),
bl as (select trim(contract_id) as contract_id, sum(amount) as s from invoices
       where issued_on >= date '2026-01-01' group by 1)
select ac.contract_id, names.customer_name,
       cast(coalesce(dep.n, 0) as bigint) as assets,
       cast(coalesce(pl.n, 0) as bigint) as price_lines,
       cast(coalesce(pl.s, 0) as decimal(28,2)) as lines_total,
       cast(coalesce(bl.s, 0) as decimal(28,2)) as billed
from ac
left join names on names.customer_id = ac.customer_id
left join dep on dep.contract_id = ac.contract_id
left join pl on pl.contract_id = ac.contract_id
left join bl on bl.contract_id = ac.contract_id
