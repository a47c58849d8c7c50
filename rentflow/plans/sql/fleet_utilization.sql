-- Per product group: non-retired assets, those whose latest movement sent
-- them to an approved contract, their share, and the summed (contract,
-- product, plan) unit prices of the ones on rent.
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
ac as (select trim(contract_id) as contract_id from contracts where trim(status) = '3'),
dep as (
    select l.asset_id, l.contract_id, coalesce(l.plan, '') as plan_key
    from latest l join ac on ac.contract_id = l.contract_id
    where l.direction = 'E'
),
fleet as (
    select trim(asset_id) as asset_id, trim(product_id) as product_id from assets
    where not coalesce(upper(status) like '%INATIV%', false) and asset_id is not null
),
sums as (
    select trim(contract_id) as contract_id, trim(product_id) as product_id,
           coalesce(plan, '') as plan_key, sum(coalesce(unit_price, 0)) as price_sum
    from price_lines group by 1, 2, 3
),
groups as (
    select trim(product_id) as product_id, max(product_group) as product_group
    from products where product_id is not null group by 1
),
per_asset as (
    select f.asset_id, g.product_group, d.contract_id is not null as on_rent,
           case when d.contract_id is not null then coalesce(s.price_sum, 0) end as price
    from fleet f
    left join dep d on d.asset_id = f.asset_id
    left join sums s on s.contract_id = d.contract_id and s.product_id = f.product_id
                    and s.plan_key = d.plan_key
    left join groups g on g.product_id = f.product_id
)
select product_group,
       cast(count(*) as bigint) as fleet_assets,
       cast(count(*) filter (where on_rent) as bigint) as on_rent_assets,
       round(count(*) filter (where on_rent) / count(*), 4) as utilization,
       cast(coalesce(sum(price), 0) as decimal(28,2)) as monthly_value
from per_asset
group by product_group
