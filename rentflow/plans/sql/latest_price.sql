-- Highest-row-id price line per (contract, product).
select contract_id, product_id, row_id, plan, cast(coalesce(unit_price, 0) as decimal(18,2)) as unit_price
from (
    select trim(contract_id) as contract_id, trim(product_id) as product_id, row_id, plan, unit_price,
           row_number() over (partition by trim(contract_id), trim(product_id) order by row_id desc) as rn
    from price_lines
) t where rn = 1
