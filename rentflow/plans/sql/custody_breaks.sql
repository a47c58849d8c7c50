WITH m AS (
  SELECT DISTINCT row_id, trim(asset_id) AS asset_id, nullif(trim(contract_id), '') AS contract_id,
         upper(trim(direction)) AS direction, moved_on, seq
  FROM movements WHERE trim(asset_id) <> '' AND moved_on IS NOT NULL AND upper(trim(direction)) IN ('E', 'R')
), n AS (
  SELECT *, lag(direction) OVER w AS before, lag(row_id) OVER w AS previous_row_id, lag(contract_id) OVER w AS previous_contract_id
  FROM m WINDOW w AS (PARTITION BY asset_id ORDER BY moved_on, seq NULLS FIRST, row_id)
)
SELECT row_id, asset_id, contract_id, moved_on,
       CASE WHEN direction = 'E' THEN 'sent_while_out' WHEN before IS DISTINCT FROM 'E' THEN 'returned_while_in'
            ELSE 'returned_elsewhere' END AS problem, previous_row_id, previous_contract_id
FROM n
WHERE (direction = 'E' AND before = 'E') OR (direction = 'R' AND before IS DISTINCT FROM 'E')
   OR (direction = 'R' AND contract_id IS DISTINCT FROM previous_contract_id)
