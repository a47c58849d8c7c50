-- CRM assets with the contract link resolved for deployed assets.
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
ids as (select trim(contract_number) as num, min(id) as crm_id from crm_contracts
        where contract_number is not null group by 1)
select x.id, x.name,
       case when d.asset_id is not null and trim(d.contract_id) <> '' then ids.crm_id else x.contract_id end
           as contract_id,
       coalesce(d.asset_id is not null and trim(d.contract_id) <> '', false) as changed
from crm_assets x
left join dep d on d.asset_id = trim(x.name)
left join ids on ids.num = d.contract_id
