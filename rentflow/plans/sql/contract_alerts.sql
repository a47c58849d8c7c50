-- Approved contracts with no assets, no priced lines, or counts more than 5 apart.
with latest as (
    select trim(asset_id) as asset_id, trim(contract_id) as contract_id, upper(trim(direction)) as direction
    from movements where asset_id is not null
    qualify row_number() over (partition by trim(asset_id)
                               order by moved_on desc nulls last, seq desc nulls last, row_id desc) = 1
),
ac as (select trim(contract_id) as contract_id from contracts where trim(status) = '3'),
h as (
    select ac.contract_id,
           (select count(*) from latest l where l.direction = 'E' and l.contract_id = ac.contract_id) as assets,
           (select count(*) from price_lines p where trim(p.contract_id) = ac.contract_id
                                                 and p.unit_price is not null) as priced_lines
    from ac
)
select contract_id, cast(assets as bigint) as assets, cast(priced_lines as bigint) as priced_lines,
       assets = 0 as no_assets, priced_lines = 0 as no_lines,
       (assets > 0 and priced_lines > 0 and abs(assets - priced_lines) > 5) as divergent
from h
where assets = 0 or priced_lines = 0 or (assets > 0 and priced_lines > 0 and abs(assets - priced_lines) > 5)
