-- Per approved contract: assets whose latest movement sent them there (known,
-- not retired) and the sum of all their (contract, product, plan) unit prices.
with m as (
    select row_id, trim(asset_id) as asset_id, trim(contract_id) as contract_id,
           upper(trim(direction)) as direction, moved_on, seq, plan
    from movements
    where asset_id is not null
),
latest as (
    select * from m
    qualify row_number() over (partition by asset_id
                               order by moved_on desc nulls last, seq desc nulls last, row_id desc) = 1
),
ac as (
    select trim(contract_id) as contract_id, trim(customer_id) as customer_id, start_date, end_date
    from contracts where trim(status) = '3'
),
names as (
    select trim(customer_id) as customer_id, customer_name from invoices
    where customer_id is not null
    qualify row_number() over (partition by trim(customer_id) order by row_id desc) = 1
),
live as (
    select trim(asset_id) as asset_id, trim(product_id) as product_id from assets
    where not coalesce(upper(status) like '%INATIV%', false)
),
dep as (
    select l.asset_id, l.contract_id, a.product_id, coalesce(l.plan, '') as plan_key
    from latest l join ac on ac.contract_id = l.contract_id join live a on a.asset_id = l.asset_id
    where l.direction = 'E'
),
priced as (
    select d.contract_id, d.asset_id, coalesce(sum(coalesce(p.unit_price, 0)), 0) as price
    from dep d left join price_lines p
      on trim(p.contract_id) = d.contract_id and trim(p.product_id) = d.product_id
     and coalesce(p.plan, '') = d.plan_key
    group by d.contract_id, d.asset_id
),
per as (select contract_id, count(*) as n, sum(price) as v from priced group by contract_id)
select ac.contract_id, n.customer_name, ac.start_date, ac.end_date,
       cast(coalesce(per.n, 0) as bigint) as asset_count,
       cast(coalesce(per.v, 0) as decimal(28,2)) as monthly_value
from ac left join names n on n.customer_id = ac.customer_id
        left join per on per.contract_id = ac.contract_id
