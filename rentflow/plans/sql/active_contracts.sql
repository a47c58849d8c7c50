-- Approved contracts with the name on the customer's highest-row-id invoice.
select trim(c.contract_id) as contract_id, trim(c.customer_id) as customer_id,
       (select i.customer_name from invoices i
         where trim(i.customer_id) = trim(c.customer_id)
         order by i.row_id desc limit 1) as customer_name,
       c.start_date, c.end_date
from contracts c where trim(c.status) = '3'
