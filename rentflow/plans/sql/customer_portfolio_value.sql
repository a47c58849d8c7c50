-- Per customer, the latest two-key price summed over their assets on rent.
with latest as (
    select trim(asset_id) as asset_id, trim(contract_id) as contract_id, upper(trim(direction)) as direction
    from movements where asset_id is not null
    qualify row_number() over (partition by trim(asset_id)
                               order by moved_on desc nulls last, seq desc nulls last, row_id desc) = 1
),
a as (
    select trim(asset_id) as asset_id, trim(product_id) as product_id from assets
    where upper(status) like '%INDISPON%' and not upper(status) like '%INATIV%'
),
lp as (
    select trim(contract_id) as c, trim(product_id) as p, coalesce(unit_price, 0) as price from price_lines
    qualify row_number() over (partition by trim(contract_id), trim(product_id) order by row_id desc) = 1
)
select trim(c.customer_id) as customer_id, cast(count(*) as bigint) as assets,
       cast(coalesce(sum(coalesce(lp.price, 0)), 0) as decimal(28,2)) as value
from latest l
join a on a.asset_id = l.asset_id
join contracts c on trim(c.contract_id) = l.contract_id
left join lp on lp.c = l.contract_id and lp.p = a.product_id
where l.direction = 'E'
group by trim(c.customer_id)
