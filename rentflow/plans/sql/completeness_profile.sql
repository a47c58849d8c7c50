-- Rows per completeness rule of the feed columns, with each table's row count.
with pl as (
    select p.*, pr.description as d, trim(p.product_id) as pid
    from price_lines p left join products pr on trim(pr.product_id) = trim(p.product_id)
)
select 'movements' as table_name, 'asset_id' as column_name, 'null' as rule,
       cast(count(*) filter (where asset_id is null) as bigint) as matching, cast(count(*) as bigint) as rows from movements
union all select 'movements', 'contract_id', 'null', count(*) filter (where contract_id is null), count(*) from movements
union all select 'movements', 'moved_on', 'null', count(*) filter (where moved_on is null), count(*) from movements
union all select 'movements', 'plan', 'empty', count(*) filter (where plan is null or trim(plan) = ''), count(*) from movements
union all select 'price_lines', 'unit_price', 'null', count(*) filter (where unit_price is null), count(*) from pl
union all select 'price_lines', 'unit_price', 'zero', count(*) filter (where unit_price = 0), count(*) from pl
union all select 'price_lines', 'product_id', 'desc_is_code', count(*) filter (where d is null or d = pid), count(*) from pl
union all select 'invoices', 'contract_id', 'empty', count(*) filter (where contract_id is null or trim(contract_id) = ''), count(*) from invoices
union all select 'invoices', 'amount', 'null', count(*) filter (where amount is null), count(*) from invoices
union all select 'invoices', 'settled', 'settled', count(*) filter (where trim(settled) = 'S'), count(*) from invoices
union all select 'invoices', 'settled', 'open', count(*) filter (where trim(settled) is distinct from 'S'), count(*) from invoices
