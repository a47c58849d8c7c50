-- Earliest send date per asset, else the date of its latest movement.
with m as (
    select trim(asset_id) as asset_id, upper(trim(direction)) as direction, moved_on, seq, row_id
    from movements where asset_id is not null
),
latest as (
    select asset_id, moved_on from m
    qualify row_number() over (partition by asset_id
                               order by moved_on desc nulls last, seq desc nulls last, row_id desc) = 1
),
firsts as (select asset_id, min(case when direction = 'E' then moved_on end) as fs from m group by asset_id)
select f.asset_id, coalesce(f.fs, l.moved_on) as first_sent_on
from firsts f join latest l on l.asset_id = f.asset_id
