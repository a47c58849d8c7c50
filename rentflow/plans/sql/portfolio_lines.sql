-- Deployed, known, non-retired assets with every (contract, product, plan) price line.
with latest as (
    select trim(asset_id) as asset_id, trim(contract_id) as contract_id,
           upper(trim(direction)) as direction, plan
    from movements where asset_id is not null
    qualify row_number() over (partition by trim(asset_id)
                               order by moved_on desc nulls last, seq desc nulls last, row_id desc) = 1
),
ac as (select trim(contract_id) as contract_id, start_date, end_date from contracts where trim(status) = '3'),
dep as (
    select l.asset_id, l.contract_id, trim(a.product_id) as product_id, l.plan, ac.start_date, ac.end_date
    from latest l
    join ac on ac.contract_id = l.contract_id
    join assets a on trim(a.asset_id) = l.asset_id and not coalesce(upper(a.status) like '%INATIV%', false)
    where l.direction = 'E'
)
select d.asset_id, d.contract_id, d.product_id, pr.product_group, d.plan, d.start_date, d.end_date,
       p.row_id as price_row_id,
       cast(case when p.row_id is null then 0 else p.unit_price end as decimal(18,2)) as unit_price
from dep d
left join price_lines p on trim(p.contract_id) = d.contract_id and trim(p.product_id) = d.product_id
                       and coalesce(p.plan, '') = coalesce(d.plan, '')
left join products pr on trim(pr.product_id) = d.product_id
