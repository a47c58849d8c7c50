-- Looks up every asset's latest movement at the end of every month.
WITH months AS (
  SELECT unnest(generate_series(DATE '2015-01-01', DATE '2026-09-01', INTERVAL 1 MONTH))::DATE AS month
), m AS (
  SELECT trim(asset_id) AS asset_id, trim(contract_id) AS contract_id, coalesce(plan, '') AS plan,
         upper(trim(direction)) AS direction, moved_on, coalesce(seq, -2147483648) AS seq, row_id
  FROM movements WHERE trim(asset_id) <> '' AND moved_on IS NOT NULL
), latest AS (
  SELECT month, asset_id, max({'a': moved_on, 'b': seq, 'c': row_id, 'contract_id': contract_id, 'plan': plan,
                               'direction': direction}) AS x
  FROM months JOIN m ON moved_on <= last_day(month) GROUP BY ALL
), prices AS (
  SELECT trim(contract_id) AS contract_id, trim(product_id) AS product_id, coalesce(plan, '') AS plan,
         sum(unit_price) AS price
  FROM price_lines GROUP BY ALL
), expected AS (
  SELECT x.contract_id AS contract_id, month, count(*) AS assets, sum(coalesce(price, 0)) AS expected, 0 AS billed
  FROM latest l JOIN assets a ON a.asset_id = l.asset_id
  LEFT JOIN prices p ON p.contract_id = x.contract_id AND p.product_id = trim(a.product_id) AND p.plan = x.plan
  WHERE x.direction = 'E' AND coalesce(upper(a.status), '') NOT LIKE '%INATIV%' GROUP BY ALL
), billed AS (
  SELECT trim(contract_id) AS contract_id, date_trunc('month', issued_on)::DATE AS month, 0 AS assets, 0 AS expected,
         coalesce(sum(amount), 0) AS billed
  FROM invoices WHERE issued_on <= DATE '2026-09-30' GROUP BY ALL
)
SELECT contract_id, month, sum(assets)::BIGINT AS assets, sum(expected) AS expected, sum(billed) AS billed,
       sum(expected) - sum(billed) AS gap
FROM (FROM expected UNION ALL FROM billed) WHERE contract_id IN (SELECT contract_id FROM contracts) GROUP BY ALL
