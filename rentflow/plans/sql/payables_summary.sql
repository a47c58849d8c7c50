-- Payables due after 2026-09-30 minus 120 days: rows, paid and open.
select cast(count(*) as bigint) as rows,
       cast(count(*) filter (where payment_batch > 0) as bigint) as paid_rows,
       cast(coalesce(sum(amount) filter (where payment_batch > 0), 0) as decimal(28,2)) as paid_amount,
       cast(count(*) filter (where payment_batch = 0) as bigint) as open_rows,
       cast(coalesce(sum(amount) filter (where payment_batch = 0), 0) as decimal(28,2)) as open_amount
from payables where due_on > date '2026-09-30' - interval 120 day
