-- The five highest-row-id movements of each asset.
select asset_id, cast(rnk as integer) as rank, row_id, contract_id, direction, moved_on
from (
    select *, row_number() over (partition by asset_id order by row_id desc) as rnk
    from (select distinct row_id, trim(asset_id) as asset_id, trim(contract_id) as contract_id,
                 upper(trim(direction)) as direction, moved_on
          from movements where asset_id is not null) d
) t where rnk <= 5
