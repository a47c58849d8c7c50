-- Active contracts as written to and read back from the CSV snapshot (every column as text).
select trim(c.contract_id) as contract_id, trim(c.customer_id) as customer_id,
       (select i.customer_name from invoices i where trim(i.customer_id) = trim(c.customer_id)
         order by i.row_id desc limit 1) as customer_name,
       strftime(c.start_date, '%Y-%m-%d') as start_date, strftime(c.end_date, '%Y-%m-%d') as end_date
from contracts c where trim(c.status) = '3'
