-- Invoice count and total per issue year.
select cast(year(issued_on) as integer) as year, cast(count(*) as bigint) as invoices,
       cast(coalesce(sum(amount), 0) as decimal(28,2)) as total
from invoices where issued_on is not null group by 1
