-- CRM assets with the ERP contract and customer name of deployed assets.
with latest as (
    select trim(asset_id) as asset_id, trim(contract_id) as contract_id, upper(trim(direction)) as direction
    from movements where asset_id is not null
    qualify row_number() over (partition by trim(asset_id)
                               order by moved_on desc nulls last, seq desc nulls last, row_id desc) = 1
),
dep as (
    select l.asset_id, l.contract_id, trim(c.customer_id) as customer_id
    from latest l join contracts c on trim(c.contract_id) = l.contract_id and trim(c.status) = '3'
    where l.direction = 'E'
),
names as (
    select trim(customer_id) as customer_id, customer_name from invoices where customer_id is not null
    qualify row_number() over (partition by trim(customer_id) order by row_id desc) = 1
)
select x.id, x.name, d.contract_id as erp_contract, n.customer_name, d.contract_id is not null as assigned
from crm_assets x
left join dep d on d.asset_id = trim(x.name)
left join names n on n.customer_id = d.customer_id
