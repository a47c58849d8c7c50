-- Ten approved contracts with the largest totals over lines priced above 0.
with ac as (select trim(contract_id) as contract_id, trim(customer_id) as customer_id from contracts where trim(status) = '3'),
names as (
    select trim(customer_id) as customer_id, customer_name from invoices where customer_id is not null
    qualify row_number() over (partition by trim(customer_id) order by row_id desc) = 1
),
per as (
    select trim(contract_id) as contract_id, sum(line_total) as lt, count(*) as n,
           avg(cast(unit_price as double)) as m
    from price_lines where unit_price > 0 and trim(contract_id) in (select contract_id from ac)
    group by 1
),
ranked as (select *, row_number() over (order by lt desc nulls last, contract_id) as rnk from per)
select cast(r.rnk as integer) as rank, r.contract_id, names.customer_name, cast(r.n as bigint) as lines,
       cast(coalesce(r.lt, 0) as decimal(28,2)) as lines_total, r.m as mean_unit_price
from ranked r join ac on ac.contract_id = r.contract_id
left join names on names.customer_id = ac.customer_id
where r.rnk <= 10
