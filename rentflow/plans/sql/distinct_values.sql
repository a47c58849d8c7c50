-- Non-blank distinct product groups numbered in ascending order.
select cast(row_number() over (order by value) as integer) as pos, value
from (select distinct product_group as value from products
      where product_group is not null and trim(product_group) <> '') t
