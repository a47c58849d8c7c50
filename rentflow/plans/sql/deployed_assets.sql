-- Assets whose latest movement is a send on an approved contract, with the customer.
with latest as (
    select trim(asset_id) as asset_id, trim(contract_id) as contract_id,
           upper(trim(direction)) as direction, moved_on, plan
    from movements where asset_id is not null
    qualify row_number() over (partition by trim(asset_id)
                               order by moved_on desc nulls last, seq desc nulls last, row_id desc) = 1
)
select l.asset_id, l.contract_id, trim(c.customer_id) as customer_id,
       (select i.customer_name from invoices i where trim(i.customer_id) = trim(c.customer_id)
         order by i.row_id desc limit 1) as customer_name,
       l.moved_on, l.plan
from latest l join contracts c on trim(c.contract_id) = l.contract_id and trim(c.status) = '3'
where l.direction = 'E'
