-- Commission of invoices with a contract issued in Q2 2026: 10% first instalment, 1% otherwise.
select i.row_id, trim(i.contract_id) as contract_id, c.seller_name, i.instalment, i.amount,
       cast(case when i.instalment = 1 then 0.10 else 0.01 end as decimal(4,2)) as rate,
       cast(i.amount * case when i.instalment = 1 then 0.10 else 0.01 end as decimal(22,4)) as commission
from invoices i left join contracts c on trim(c.contract_id) = trim(i.contract_id)
where i.issued_on between date '2026-04-01' and date '2026-06-30' and trim(i.contract_id) <> ''
