-- The queue after claiming the 50 oldest pending requests.
with c as (
    select request_id from outbox where status = 'pendente' order by created_at, request_id limit 50
)
select o.request_id, case when c.request_id is not null then 'processando' else o.status end as status,
       o.created_at, c.request_id is not null as claimed
from outbox o left join c on c.request_id = o.request_id
