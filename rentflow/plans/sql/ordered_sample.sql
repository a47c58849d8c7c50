WITH m AS (SELECT DISTINCT row_id, loaded_at, seq FROM movements)
SELECT 'latest_movements' AS sample,
       row_number() OVER (ORDER BY loaded_at DESC NULLS LAST, seq DESC NULLS LAST, row_id DESC) AS rank, row_id
FROM m QUALIFY rank <= 10
UNION ALL
SELECT 'first_price_lines',
       row_number() OVER (ORDER BY contract_id NULLS FIRST, plan NULLS FIRST, row_id) AS rank, row_id
FROM price_lines QUALIFY rank <= 10
UNION ALL
SELECT 'latest_invoices', row_number() OVER (ORDER BY row_id DESC) AS rank, row_id
FROM invoices WHERE trim(contract_id) <> '' QUALIFY rank <= 5
