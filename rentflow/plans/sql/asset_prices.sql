-- Every price line on each catalog asset's current contract and product, any plan.
with latest as (
    select trim(asset_id) as asset_id, trim(contract_id) as contract_id
    from movements where asset_id is not null
    qualify row_number() over (partition by trim(asset_id)
                               order by moved_on desc nulls last, seq desc nulls last, row_id desc) = 1
)
select trim(a.asset_id) as asset_id, l.contract_id as current_contract, trim(a.product_id) as product_id,
       p.row_id as price_row_id, p.plan, p.unit_price
from assets a
join latest l on l.asset_id = trim(a.asset_id)
join price_lines p on trim(p.contract_id) = l.contract_id and trim(p.product_id) = trim(a.product_id)
where not coalesce(upper(a.status) like '%INATIV%', false) and l.contract_id is not null
