-- Open payables due from 2026-09-30 to 90 days later.
select row_id, supplier_name, amount, due_on, expense_type from payables
where coalesce(payment_batch, 0) = 0
  and due_on between date '2026-09-30' and date '2026-09-30' + interval 90 day
