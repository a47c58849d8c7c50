-- Invoices issued from 2026-01-01 with the contract's seller and a yes/no settled label.
select i.row_id, i.invoice_number, i.instalment,
       coalesce(nullif(trim(i.contract_id), ''), 'Sem contrato') as contract_label,
       i.customer_name, i.amount, i.issued_on, i.due_on, c.seller_name,
       case when trim(i.settled) = 'S' then 'Sim' else 'Não' end as settled_label
from invoices i
left join contracts c on trim(c.contract_id) = nullif(trim(i.contract_id), '')
where i.issued_on >= date '2026-01-01'
