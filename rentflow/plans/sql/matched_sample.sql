-- Ten (movement, price line) pairs on contract and product with the highest row ids.
with m as (select distinct row_id, trim(contract_id) as contract_id, trim(asset_id) as asset_id from movements),
l as (select m.row_id, m.contract_id, trim(a.product_id) as product_id from m
      left join assets a on trim(a.asset_id) = m.asset_id)
select l.row_id, p.row_id as price_row_id, l.contract_id, l.product_id, p.unit_price, pr.description
from l join price_lines p on trim(p.contract_id) = l.contract_id and trim(p.product_id) = l.product_id
left join products pr on trim(pr.product_id) = l.product_id
order by l.row_id desc, p.row_id desc limit 10
