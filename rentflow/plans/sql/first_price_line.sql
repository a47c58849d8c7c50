-- Label 'product - price' of each contract's lowest-row-id price line.
select contract_id,
       case when product_id is null or unit_price is null then null
            else product_id || ' - ' || cast(cast(unit_price as decimal(18,2)) as varchar) end as label
from (
    select trim(contract_id) as contract_id, trim(product_id) as product_id, unit_price,
           row_number() over (partition by trim(contract_id) order by row_id) as rn
    from price_lines where contract_id is not null
) t where rn = 1
