-- Contract mirror after one refresh: approved contracts with a code, terms and customer name.
with c as (
    select distinct trim(contract_id) as contract_id, trim(customer_id) as customer_id, start_date, end_date
    from contracts where trim(status) = '3' and trim(contract_id) <> ''
),
names as (
    select trim(customer_id) as customer_id, customer_name from invoices where customer_id is not null
    qualify row_number() over (partition by trim(customer_id) order by row_id desc) = 1
)
select c.contract_id, c.customer_id, names.customer_name, c.start_date, c.end_date, timestamp '2026-09-30 00:00:00' as synced_at
from c left join names on names.customer_id = c.customer_id
