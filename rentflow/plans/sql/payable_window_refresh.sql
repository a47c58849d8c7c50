-- Payables mirror after upserting rows due from 120 days before 2026-09-30 onward.
select row_id, invoice_number, supplier_id, supplier_name, amount, issued_on, due_on,
       expected_on as payment_date, amount as payment_amount, coalesce(payment_batch > 0, false) as paid,
       expense_type, cost_center, timestamp '2026-09-30 00:00:00' as synced_at
from payables where due_on > date '2026-09-30' - interval 120 day
