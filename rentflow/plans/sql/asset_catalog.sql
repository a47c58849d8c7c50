-- Non-retired assets with product group, latest movement and the two-sided consistency flag.
with latest as (
    select trim(asset_id) as asset_id, trim(contract_id) as contract_id, upper(trim(direction)) as direction, moved_on
    from movements where asset_id is not null
    qualify row_number() over (partition by trim(asset_id)
                               order by moved_on desc nulls last, seq desc nulls last, row_id desc) = 1
)
select trim(a.asset_id) as asset_id, trim(a.product_id) as product_id, a.description, a.status,
       p.product_group, p.product_subgroup, l.direction as last_direction, l.moved_on as last_moved_on,
       l.contract_id as current_contract,
       coalesce((upper(a.status) like '%INDISPON%' and l.direction = 'R')
                or (not coalesce(upper(a.status) like '%INDISPON%', false) and l.direction = 'E'), false)
           as inconsistent
from assets a
left join products p on trim(p.product_id) = trim(a.product_id)
left join latest l on l.asset_id = trim(a.asset_id)
where not coalesce(upper(a.status) like '%INATIV%', false)
