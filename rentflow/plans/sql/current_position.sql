-- Each asset's latest trace row.
with m as (
    select distinct row_id, trim(asset_id) as asset_id, trim(contract_id) as contract_id,
           upper(trim(direction)) as direction, moved_on, seq, plan
    from movements
),
lp as (
    select trim(contract_id) as c, trim(product_id) as p, coalesce(unit_price, 0) as price from price_lines
    qualify row_number() over (partition by trim(contract_id), trim(product_id) order by row_id desc) = 1
),
trace as (
    select m.row_id, m.asset_id, m.contract_id, trim(c.customer_id) as customer_id,
           case trim(c.status) when '3' then 'Aprovado' when '4' then 'Reprovado' when '5' then 'Encerrado'
                else trim(c.status) end as contract_status,
           m.direction, case when m.direction = 'E' then 'Envio' else 'Retorno' end as direction_label,
           m.moved_on, m.seq, m.plan, trim(a.product_id) as product_id, a.description, a.serial,
           a.status as asset_status, cast(coalesce(lp.price, 0) as decimal(18,2)) as unit_price
    from m
    join contracts c on trim(c.contract_id) = m.contract_id
    left join assets a on trim(a.asset_id) = m.asset_id
    left join lp on lp.c = m.contract_id and lp.p = trim(a.product_id)
    where not coalesce(upper(a.status) like '%INATIV%', false)
),
pos as (
    select asset_id, row_id, contract_id, direction, moved_on, asset_status, unit_price,
           coalesce(upper(asset_status) like '%INDISPON%' and not upper(asset_status) like '%INATIV%'
                    and direction = 'E', false) as on_rent
    from trace where asset_id is not null
    qualify row_number() over (partition by asset_id
        order by moved_on desc nulls last, seq desc nulls last,
                 coalesce(try_cast(contract_id as bigint), 0) desc, row_id desc) = 1
)
select * from pos
