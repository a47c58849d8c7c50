-- Rows, distinct invoice numbers and the excess.
select cast(count(*) as bigint) as rows, cast(count(distinct invoice_number) as bigint) as distinct_keys,
       cast(count(*) - count(distinct invoice_number) as bigint) as excess
from invoices
