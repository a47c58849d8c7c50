-- Per due month: received, paid and still to pay.
with r as (
    select date_trunc('month', due_on) as month,
           case when trim(settled) = 'S' then amount end as received,
           cast(null as decimal(18,2)) as paid, cast(null as decimal(18,2)) as to_pay
    from invoices where due_on is not null
    union all
    select date_trunc('month', due_on), null,
           case when payment_batch > 0 then amount end,
           case when coalesce(payment_batch, 0) = 0 then amount end
    from payables where due_on is not null
)
select cast(month as date) as month, cast(coalesce(sum(received), 0) as decimal(28,2)) as received,
       cast(coalesce(sum(paid), 0) as decimal(28,2)) as paid,
       cast(coalesce(sum(to_pay), 0) as decimal(28,2)) as to_pay
from r group by month
