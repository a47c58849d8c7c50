-- Invoice count and total by document type, instalment and settlement state.
select 'document_type' as dimension, coalesce(document_type, 'Sem tipo') as value,
       cast(count(*) as bigint) as invoices, cast(coalesce(sum(amount), 0) as decimal(28,2)) as total
from invoices group by 2
union all
select 'instalment', cast(instalment as varchar), cast(count(*) as bigint),
       cast(coalesce(sum(amount), 0) as decimal(28,2))
from invoices group by 2
union all
select 'settled', case when trim(settled) = 'S' then 'settled' else 'open' end, cast(count(*) as bigint),
       cast(coalesce(sum(amount), 0) as decimal(28,2))
from invoices group by 2
