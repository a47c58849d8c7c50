-- Coverage of two candidate keys from movements (with asset product) to price lines.
with m as (
    select distinct row_id, trim(contract_id) as contract_id, trim(asset_id) as asset_id, plan from movements
),
l as (
    select m.*, a.product_id from m
    left join (select trim(asset_id) as asset_id, trim(product_id) as product_id from assets
               qualify row_number() over (partition by trim(asset_id) order by product_id) = 1) a
      on a.asset_id = m.asset_id
),
j1 as (select l.row_id, p.row_id as pr from l left join price_lines p
         on trim(p.contract_id) = l.contract_id and trim(p.product_id) = l.product_id),
j2 as (select l.row_id, p.row_id as pr from l left join price_lines p
         on trim(p.contract_id) = l.contract_id and trim(p.product_id) = l.product_id
        and coalesce(p.plan, '') = coalesce(l.plan, ''))
select 'contract_product' as candidate, cast(count(*) as bigint) as total,
       cast(count(pr) as bigint) as matched, cast(count(*) - count(pr) as bigint) as unmatched,
       100.0 * count(pr) / count(*) as matched_pct, 100.0 * (count(*) - count(pr)) / count(*) as unmatched_pct
from j1
union all
select 'contract_product_plan', count(*), count(pr), count(*) - count(pr),
       100.0 * count(pr) / count(*), 100.0 * (count(*) - count(pr)) / count(*)
from j2
