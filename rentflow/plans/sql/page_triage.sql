-- Landed pages labelled empty, error or usable, with a keyword score for usable ones.
with t as (
    select page_id, html,
           case when coalesce(length(html), 0) < 500 then 'empty'
                when lower(html) like '%sessão expirada%' or lower(html) like '%erro%'
                  or lower(html) like '%login%' then 'error'
                else 'usable' end as label
    from order_pages
)
select page_id, label,
       cast(case when label = 'usable'
                 then (html like '%OS%')::int + (html like '%Cliente%')::int + (html like '%Status%')::int
                      + (html like '%Técnico%')::int + (html like '%Abertura%')::int
                 else 0 end as integer) as score
from t
