-- Ten highest movements with no price line on contract and product, with the contract's first-line hint.
with m as (select distinct row_id, trim(contract_id) as contract_id, trim(asset_id) as asset_id from movements),
l as (select m.row_id, m.contract_id, trim(a.product_id) as product_id from m
      left join assets a on trim(a.asset_id) = m.asset_id),
hint as (
    select trim(contract_id) as contract_id,
           case when product_id is null or unit_price is null then null
                else trim(product_id) || ' - ' || cast(unit_price as varchar) end as hint
    from price_lines where contract_id is not null
    qualify row_number() over (partition by trim(contract_id) order by row_id) = 1
),
miss as (
    select * from l where not exists (select 1 from price_lines p where trim(p.contract_id) = l.contract_id
                                                                  and trim(p.product_id) = l.product_id)
    order by row_id desc limit 10
)
select miss.row_id, miss.contract_id, miss.product_id, hint.hint
from miss left join hint on hint.contract_id = miss.contract_id
