-- Statistics over lines priced above 0, and unit price times quantity over all lines.
select cast(count(*) filter (where unit_price > 0) as bigint) as lines,
       min(unit_price) filter (where unit_price > 0) as min_price,
       max(unit_price) filter (where unit_price > 0) as max_price,
       avg(cast(unit_price as double)) filter (where unit_price > 0) as mean_price,
       cast(coalesce(sum(line_total) filter (where unit_price > 0), 0) as decimal(28,2)) as lines_total,
       cast(coalesce(sum(unit_price * quantity), 0) as decimal(38,2)) as unit_times_quantity
from price_lines
