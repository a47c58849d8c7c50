WITH m AS (
  SELECT DISTINCT row_id, trim(asset_id) AS asset_id, trim(contract_id) AS contract_id, plan,
         upper(trim(direction)) AS direction, moved_on, seq
  FROM movements WHERE trim(asset_id) <> '' AND moved_on IS NOT NULL
), n AS (
  SELECT *, lead(moved_on) OVER w AS ended_on, lead(direction) OVER w AS ended_by
  FROM m WINDOW w AS (PARTITION BY asset_id ORDER BY moved_on, seq NULLS FIRST, row_id)
)
SELECT row_id, asset_id, contract_id, plan, moved_on AS started_on, ended_on, ended_by,
       date_diff('day', moved_on, coalesce(ended_on, DATE '2026-09-30')) AS days
FROM n WHERE direction = 'E'
