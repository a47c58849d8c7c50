-- Count, distinct contracts and customers, and total for Q2 2026.
select cast(count(*) as bigint) as invoices, cast(count(distinct contract_id) as bigint) as contracts,
       cast(count(distinct customer_id) as bigint) as customers,
       cast(coalesce(sum(amount), 0) as decimal(28,2)) as total
from invoices where issued_on between date '2026-04-01' and date '2026-06-30'
