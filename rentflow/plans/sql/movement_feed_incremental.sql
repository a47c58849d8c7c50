-- Movement mirror after a full load from cursor 0: one row per row id, NULL plan as ''.
select distinct row_id, asset_id, contract_id, direction, moved_on, seq, coalesce(plan, '') as plan,
       order_number, timestamp '2026-09-30 00:00:00' as synced_at
from movements
