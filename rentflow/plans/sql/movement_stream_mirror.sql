-- The movement mirror built from the stream: one row per row id, NULL plan as ''.
select distinct row_id, asset_id, contract_id, direction, moved_on, seq, coalesce(plan, '') as plan, order_number
from movements
