-- Non-retired assets whose latest movement is a return: days from it to 2026-09-30 and an age band.
with m as (
    select row_id, trim(asset_id) as asset_id, trim(contract_id) as contract_id,
           upper(trim(direction)) as direction, moved_on, seq
    from movements
    where asset_id is not null
),
latest as (
    select * from m
    qualify row_number() over (partition by asset_id
                               order by moved_on desc nulls last, seq desc nulls last, row_id desc) = 1
),
live as (
    select trim(asset_id) as asset_id, trim(product_id) as product_id from assets
    where not coalesce(upper(status) like '%INATIV%', false) and asset_id is not null
),
groups as (
    select trim(product_id) as product_id, max(product_group) as product_group
    from products where product_id is not null group by 1
),
back as (
    select l.asset_id, a.product_id, g.product_group, l.contract_id, l.moved_on as returned_on,
           cast(datediff('day', l.moved_on, date '2026-09-30') as integer) as days_idle
    from latest l join live a on a.asset_id = l.asset_id left join groups g on g.product_id = a.product_id
    where l.direction = 'R'
)
select *, case when days_idle is null then 'unknown' when days_idle <= 30 then '0-30'
               when days_idle <= 90 then '31-90' when days_idle <= 180 then '91-180' else '>180' end as age_band
from back
