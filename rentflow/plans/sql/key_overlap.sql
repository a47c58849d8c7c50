-- (contract, product) pairs of assets last sent within each contract, and whether price lines have them.
with latest as (
    select trim(contract_id) as contract_id, trim(asset_id) as asset_id, upper(trim(direction)) as direction
    from movements where asset_id is not null
    qualify row_number() over (partition by trim(contract_id), trim(asset_id)
                               order by moved_on desc nulls last, seq desc nulls last, row_id desc) = 1
),
lk as (select distinct l.contract_id, trim(a.product_id) as product_id
       from latest l join assets a on trim(a.asset_id) = l.asset_id where l.direction = 'E'),
rk as (select distinct trim(contract_id) as contract_id, trim(product_id) as product_id from price_lines)
select lk.contract_id, lk.product_id,
       exists (select 1 from rk where rk.contract_id is not distinct from lk.contract_id
                                  and rk.product_id is not distinct from lk.product_id) as in_right
from lk
