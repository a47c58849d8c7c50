-- Invoice mirror after upserting the last 90 days: one row per invoice number, highest row id wins.
with w as (
    select * from invoices where issued_on > date '2026-09-30' - interval 90 day
    qualify row_number() over (partition by invoice_number order by row_id desc) = 1
),
c as (select trim(contract_id) as contract_id, seller_id, seller_name from contracts)
select w.invoice_number, w.row_id, w.instalment, nullif(trim(w.contract_id), '') as contract_id, w.customer_id,
       w.customer_name, w.amount, w.issued_on, w.due_on, coalesce(trim(w.settled) = 'S', false) as settled,
       c.seller_id, c.seller_name, timestamp '2026-09-30 00:00:00' as synced_at
from w left join c on c.contract_id = nullif(trim(w.contract_id), '')
