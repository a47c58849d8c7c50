-- Every customer against every month, in full.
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
), rent AS (
  SELECT coalesce(trim(c.customer_id), '') AS customer_id, e.month, sum(e.expected) AS rent
  FROM expected e JOIN contracts c USING (contract_id) GROUP BY ALL
), span AS (
  SELECT month FROM months WHERE month >= (SELECT min(month) FROM rent WHERE rent <> 0)
), grid AS (
  SELECT s.month, c.customer_id, coalesce(r.rent, 0) AS now, coalesce(b.rent, 0) AS before
  FROM span s CROSS JOIN (SELECT DISTINCT customer_id FROM rent) c
  LEFT JOIN rent r ON r.month = s.month AND r.customer_id = c.customer_id
  LEFT JOIN rent b ON b.month = s.month - INTERVAL 1 MONTH AND b.customer_id = c.customer_id
)
SELECT month, sum(before) AS opening, coalesce(sum(now - before) FILTER (before = 0), 0) AS gained,
       coalesce(sum(now - before) FILTER (before <> 0 AND now > before), 0) AS expansion,
       coalesce(sum(now - before) FILTER (before <> 0 AND now <> 0 AND now < before), 0) AS contraction,
       coalesce(sum(now - before) FILTER (before <> 0 AND now = 0), 0) AS lost,
       sum(now) AS closing, count(*) FILTER (now <> 0) AS customers
FROM grid GROUP BY month
