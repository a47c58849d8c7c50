-- Per product group: returns directly followed by a send of the same asset, in days.
with m as (
    select row_id, trim(asset_id) as asset_id, upper(trim(direction)) as direction, moved_on, seq
    from movements where asset_id is not null and moved_on is not null
),
steps as (
    select asset_id, direction, moved_on,
           lead(direction) over (partition by asset_id order by moved_on, seq nulls first, row_id) as nxt,
           lead(moved_on) over (partition by asset_id order by moved_on, seq nulls first, row_id) as nxt_on
    from m
),
turns as (
    select asset_id, datediff('day', moved_on, nxt_on) as days from steps where direction = 'R' and nxt = 'E'
),
a as (
    select trim(asset_id) as asset_id, max(trim(product_id)) as product_id
    from assets where asset_id is not null group by 1
),
groups as (
    select trim(product_id) as product_id, max(product_group) as product_group
    from products where product_id is not null group by 1
)
select g.product_group, cast(count(*) as bigint) as turnarounds,
       cast(median(t.days) as double) as median_days, round(avg(t.days), 2) as mean_days
from turns t left join a on a.asset_id = t.asset_id left join groups g on g.product_id = a.product_id
group by g.product_group
