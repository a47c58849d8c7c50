-- Commission per seller plus a grand total.
with l as (
    select case when c.seller_name is null or trim(c.seller_name) = '' then 'Sem vendedor'
                else c.seller_name end as seller,
           i.amount * case when i.instalment = 1 then 0.10 else 0.01 end as commission
    from invoices i left join contracts c on trim(c.contract_id) = trim(i.contract_id)
    where i.issued_on between date '2026-04-01' and date '2026-06-30' and trim(i.contract_id) <> ''
)
select seller as seller_name, cast(count(*) as bigint) as lines,
       cast(coalesce(sum(commission), 0) as decimal(28,4)) as commission
from l group by seller
union all
select 'TOTAL', cast(count(*) as bigint), cast(coalesce(sum(commission), 0) as decimal(28,4)) from l
