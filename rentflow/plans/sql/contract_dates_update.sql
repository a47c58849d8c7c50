-- CRM contracts after copying dates of approved ERP contracts matched by number.
with c as (
    select trim(contract_id) as k, start_date, end_date from contracts
    where trim(status) = '3' and trim(contract_id) <> ''
    qualify row_number() over (partition by trim(contract_id) order by start_date) = 1
)
select x.id, x.contract_number,
       case when c.k is not null then c.start_date else x.start_date end as start_date,
       case when c.k is not null then c.end_date else x.end_date end as end_date,
       x.period_months,
       case when c.k is not null then timestamp '2026-09-30 00:00:00' else x.updated_at end as updated_at
from crm_contracts x left join c on c.k = trim(x.contract_number)
