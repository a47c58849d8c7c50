-- One row of figures over approved contracts.
with latest as (
    select trim(asset_id) as asset_id, trim(contract_id) as contract_id, upper(trim(direction)) as direction
    from movements where asset_id is not null
    qualify row_number() over (partition by trim(asset_id)
                               order by moved_on desc nulls last, seq desc nulls last, row_id desc) = 1
),
ac as (select trim(contract_id) as contract_id, trim(customer_id) as customer_id from contracts where trim(status) = '3'),
dep as (select l.* from latest l join ac on ac.contract_id = l.contract_id where l.direction = 'E'),
pl as (select * from price_lines where unit_price > 0 and trim(contract_id) in (select contract_id from ac))
select cast((select count(*) from ac) as bigint) as contracts,
       cast((select count(distinct customer_id) from ac) as bigint) as customers,
       cast((select count(*) from dep) as bigint) as deployed_assets,
       cast((select count(distinct contract_id) from dep) as bigint) as contracts_with_assets,
       cast((select count(*) from pl) as bigint) as priced_lines,
       cast((select coalesce(sum(line_total), 0) from pl) as decimal(28,2)) as lines_total,
       (select avg(cast(unit_price as double)) from pl) as mean_unit_price
