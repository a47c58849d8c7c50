-- Frequency of each stored value (NULL included) of chosen columns.
select 'contracts' as table_name, 'status' as column_name, status as value, cast(count(*) as bigint) as rows
from contracts group by status
union all select 'assets', 'status', status, count(*) from assets group by status
union all select 'movements', 'direction', direction, count(*) from movements group by direction
union all select 'invoices', 'settled', settled, count(*) from invoices group by settled
union all select 'invoices', 'document_type', document_type, count(*) from invoices group by document_type
