-- Per month of 2026 plus a whole-year row: count, total, settled and open amounts.
with y as (
    select cast(month(issued_on) as integer) as month, amount, coalesce(trim(settled) = 'S', false) as s
    from invoices where issued_on >= date '2026-01-01' and issued_on < date '2027-01-01'
)
select month, cast(count(*) as bigint) as invoices, cast(coalesce(sum(amount), 0) as decimal(28,2)) as total,
       cast(coalesce(sum(amount) filter (where s), 0) as decimal(28,2)) as settled,
       cast(coalesce(sum(amount) filter (where not s), 0) as decimal(28,2)) as open
from y group by month
union all
select null, cast(count(*) as bigint), cast(coalesce(sum(amount), 0) as decimal(28,2)),
       cast(coalesce(sum(amount) filter (where s), 0) as decimal(28,2)),
       cast(coalesce(sum(amount) filter (where not s), 0) as decimal(28,2))
from y
