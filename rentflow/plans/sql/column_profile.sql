-- Rows, minimum, maximum (as text) and distinct count of chosen columns.
select 'movements' as table_name, 'row_id' as column_name, cast(count(*) as bigint) as rows, cast(min(row_id) as varchar) as min_value, cast(max(row_id) as varchar) as max_value, cast(count(distinct row_id) as bigint) as distinct_values from movements
union all
select 'movements' as table_name, 'moved_on' as column_name, cast(count(*) as bigint) as rows, strftime(min(moved_on), '%Y-%m-%d') as min_value, strftime(max(moved_on), '%Y-%m-%d') as max_value, cast(count(distinct moved_on) as bigint) as distinct_values from movements
union all
select 'movements' as table_name, 'contract_id' as column_name, cast(count(*) as bigint) as rows, cast(min(contract_id) as varchar) as min_value, cast(max(contract_id) as varchar) as max_value, cast(count(distinct contract_id) as bigint) as distinct_values from movements
union all
select 'price_lines' as table_name, 'row_id' as column_name, cast(count(*) as bigint) as rows, cast(min(row_id) as varchar) as min_value, cast(max(row_id) as varchar) as max_value, cast(count(distinct row_id) as bigint) as distinct_values from price_lines
union all
select 'price_lines' as table_name, 'valid_from' as column_name, cast(count(*) as bigint) as rows, strftime(min(valid_from), '%Y-%m-%d') as min_value, strftime(max(valid_from), '%Y-%m-%d') as max_value, cast(count(distinct valid_from) as bigint) as distinct_values from price_lines
union all
select 'price_lines' as table_name, 'contract_id' as column_name, cast(count(*) as bigint) as rows, cast(min(contract_id) as varchar) as min_value, cast(max(contract_id) as varchar) as max_value, cast(count(distinct contract_id) as bigint) as distinct_values from price_lines
union all
select 'invoices' as table_name, 'row_id' as column_name, cast(count(*) as bigint) as rows, cast(min(row_id) as varchar) as min_value, cast(max(row_id) as varchar) as max_value, cast(count(distinct row_id) as bigint) as distinct_values from invoices
union all
select 'invoices' as table_name, 'issued_on' as column_name, cast(count(*) as bigint) as rows, strftime(min(issued_on), '%Y-%m-%d') as min_value, strftime(max(issued_on), '%Y-%m-%d') as max_value, cast(count(distinct issued_on) as bigint) as distinct_values from invoices
union all
select 'invoices' as table_name, 'contract_id' as column_name, cast(count(*) as bigint) as rows, cast(min(contract_id) as varchar) as min_value, cast(max(contract_id) as varchar) as max_value, cast(count(distinct contract_id) as bigint) as distinct_values from invoices
union all
select 'payables' as table_name, 'row_id' as column_name, cast(count(*) as bigint) as rows, cast(min(row_id) as varchar) as min_value, cast(max(row_id) as varchar) as max_value, cast(count(distinct row_id) as bigint) as distinct_values from payables
union all
select 'payables' as table_name, 'due_on' as column_name, cast(count(*) as bigint) as rows, strftime(min(due_on), '%Y-%m-%d') as min_value, strftime(max(due_on), '%Y-%m-%d') as max_value, cast(count(distinct due_on) as bigint) as distinct_values from payables
union all
select 'payables' as table_name, 'contract_id' as column_name, cast(count(*) as bigint) as rows, cast(min(contract_id) as varchar) as min_value, cast(max(contract_id) as varchar) as max_value, cast(count(distinct contract_id) as bigint) as distinct_values from payables
