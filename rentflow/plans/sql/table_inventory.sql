-- Row and column counts of every table.
select 'products' as table_name, cast(count(*) as bigint) as rows, cast((select count(*) from (describe products)) as integer) as columns, true as readable from products
union all
select 'contracts' as table_name, cast(count(*) as bigint) as rows, cast((select count(*) from (describe contracts)) as integer) as columns, true as readable from contracts
union all
select 'assets' as table_name, cast(count(*) as bigint) as rows, cast((select count(*) from (describe assets)) as integer) as columns, true as readable from assets
union all
select 'movements' as table_name, cast(count(*) as bigint) as rows, cast((select count(*) from (describe movements)) as integer) as columns, true as readable from movements
union all
select 'price_lines' as table_name, cast(count(*) as bigint) as rows, cast((select count(*) from (describe price_lines)) as integer) as columns, true as readable from price_lines
union all
select 'invoices' as table_name, cast(count(*) as bigint) as rows, cast((select count(*) from (describe invoices)) as integer) as columns, true as readable from invoices
union all
select 'payables' as table_name, cast(count(*) as bigint) as rows, cast((select count(*) from (describe payables)) as integer) as columns, true as readable from payables
union all
select 'asset_register' as table_name, cast(count(*) as bigint) as rows, cast((select count(*) from (describe asset_register)) as integer) as columns, true as readable from asset_register
union all
select 'order_pages' as table_name, cast(count(*) as bigint) as rows, cast((select count(*) from (describe order_pages)) as integer) as columns, true as readable from order_pages
union all
select 'outbox' as table_name, cast(count(*) as bigint) as rows, cast((select count(*) from (describe outbox)) as integer) as columns, true as readable from outbox
union all
select 'crm_contracts' as table_name, cast(count(*) as bigint) as rows, cast((select count(*) from (describe crm_contracts)) as integer) as columns, true as readable from crm_contracts
union all
select 'crm_assets' as table_name, cast(count(*) as bigint) as rows, cast((select count(*) from (describe crm_assets)) as integer) as columns, true as readable from crm_assets
