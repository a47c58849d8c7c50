WITH m AS (
  SELECT DISTINCT row_id, trim(asset_id) AS asset_id, trim(contract_id) AS contract_id, coalesce(plan, '') AS plan,
         upper(trim(direction)) AS direction, moved_on, seq
  FROM movements WHERE trim(asset_id) <> '' AND moved_on IS NOT NULL
), n AS (
  SELECT *, coalesce(lead(moved_on) OVER w, DATE '2026-09-30') AS until
  FROM m WINDOW w AS (PARTITION BY asset_id ORDER BY moved_on, seq NULLS FIRST, row_id)
), periods AS (
  SELECT n.row_id, n.asset_id,
         greatest(12 * (year(until) - year(moved_on)) + month(until) - month(moved_on), 0) AS months,
         coalesce((SELECT sum(p.unit_price) FROM price_lines p
                   WHERE trim(p.contract_id) = n.contract_id AND trim(p.product_id) = trim(a.product_id)
                     AND coalesce(p.plan, '') = n.plan), 0) AS price
  FROM n LEFT JOIN assets a ON a.asset_id = n.asset_id WHERE direction = 'E'
), cost AS (
  SELECT trim(asset_id) AS asset_id,
         coalesce(sum(CASE WHEN regexp_full_match(trim(total_cost), '-?[0-9]+(\.[0-9]+)?')
                           THEN try_cast(trim(total_cost) AS DECIMAL(18,2)) END), 0) AS cost
  FROM asset_register WHERE trim(asset_id) <> '' GROUP BY 1
), earned AS (SELECT asset_id, sum(price * months) AS earned FROM periods GROUP BY 1)
SELECT c.asset_id, cost, coalesce(earned, 0) AS earned, coalesce(earned, 0) - cost AS balance,
       cost > 0 AND coalesce(earned, 0) >= cost AS paid_back
FROM cost c LEFT JOIN earned USING (asset_id)
