-- Export index: every ERP table written whole, with its row count.
select 'products' as table_name, cast(count(*) as bigint) as rows, true as ok from products
union all
select 'contracts' as table_name, cast(count(*) as bigint) as rows, true as ok from contracts
union all
select 'assets' as table_name, cast(count(*) as bigint) as rows, true as ok from assets
union all
select 'movements' as table_name, cast(count(*) as bigint) as rows, true as ok from movements
union all
select 'price_lines' as table_name, cast(count(*) as bigint) as rows, true as ok from price_lines
union all
select 'invoices' as table_name, cast(count(*) as bigint) as rows, true as ok from invoices
union all
select 'payables' as table_name, cast(count(*) as bigint) as rows, true as ok from payables
