-- Fifteen products on most approved contracts, over lines priced above 0.
with ac as (select trim(contract_id) as contract_id from contracts where trim(status) = '3'),
per as (
    select trim(product_id) as product_id, count(distinct trim(contract_id)) as c, count(*) as n,
           min(unit_price) as mn, max(unit_price) as mx, avg(cast(unit_price as double)) as m
    from price_lines where unit_price > 0 and trim(contract_id) in (select contract_id from ac)
    group by 1
),
ranked as (select *, row_number() over (order by c desc, n desc, product_id asc nulls last) as rnk from per)
select cast(r.rnk as integer) as rank, r.product_id, pr.description, cast(r.c as bigint) as contracts,
       cast(r.n as bigint) as lines, r.mn as min_price, r.mx as max_price, r.m as mean_price
from ranked r left join products pr on trim(pr.product_id) = r.product_id
where r.rnk <= 15
