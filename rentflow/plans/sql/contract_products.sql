-- Price lines of approved contracts with customer name and product description.
with ac as (select trim(contract_id) as contract_id, trim(customer_id) as customer_id from contracts where trim(status) = '3'),
names as (
    select trim(customer_id) as customer_id, customer_name from invoices where customer_id is not null
    qualify row_number() over (partition by trim(customer_id) order by row_id desc) = 1
)
select p.row_id, trim(p.contract_id) as contract_id, names.customer_name, trim(p.product_id) as product_id,
       pr.description, p.plan, cast(coalesce(p.quantity, 0) as integer) as quantity,
       cast(coalesce(p.unit_price, 0) as decimal(18,2)) as unit_price,
       cast(coalesce(p.line_total, 0) as decimal(18,2)) as line_total
from price_lines p
join ac on ac.contract_id = trim(p.contract_id)
left join names on names.customer_id = ac.customer_id
left join products pr on trim(pr.product_id) = trim(p.product_id)
