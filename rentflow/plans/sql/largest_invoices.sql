-- Fifteen largest invoices issued since 2026-01-01.
select cast(rnk as integer) as rank, row_id, invoice_number, customer_name, contract_id, amount, issued_on
from (select *, row_number() over (order by amount desc, row_id desc) as rnk
      from invoices where issued_on >= date '2026-01-01' and amount is not null) t
where rnk <= 15
