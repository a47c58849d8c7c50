WITH m AS (
  SELECT trim(asset_id) AS asset_id, trim(contract_id) AS contract_id, upper(trim(direction)) AS direction
  FROM movements WHERE asset_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trim(asset_id)
                             ORDER BY moved_on DESC NULLS LAST, seq DESC NULLS LAST, row_id DESC) = 1
)
SELECT row_number() OVER (
         ORDER BY CASE WHEN regexp_full_match(contract_id, '[0-9]+') THEN contract_id::HUGEINT ELSE 0 END,
                  contract_id, asset_id) AS pos, contract_id, asset_id
FROM m WHERE direction = 'E' AND contract_id IN (SELECT trim(contract_id) FROM contracts WHERE trim(status) = '3')
