WITH erp AS (SELECT trim(contract_id) AS k, start_date, end_date FROM contracts WHERE trim(status) = '3' AND trim(contract_id) <> ''),
m AS (
  SELECT trim(asset_id) AS asset_id, trim(contract_id) AS contract_id, upper(trim(direction)) AS direction
  FROM movements WHERE asset_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trim(asset_id)
                             ORDER BY moved_on DESC NULLS LAST, seq DESC NULLS LAST, row_id DESC) = 1
), links AS (
  SELECT asset_id, (SELECT min(id) FROM crm_contracts c WHERE trim(c.contract_number) = m.contract_id) AS link
  FROM m WHERE direction = 'E' AND contract_id IN (SELECT k FROM erp)
), status AS (
  SELECT trim(asset_id) AS asset_id,
         CASE WHEN upper(status) LIKE '%INATIV%' THEN 'Baixado' WHEN upper(status) LIKE '%INDISPON%' THEN 'Locado'
              WHEN upper(status) LIKE '%DISPON%' THEN 'Disponível' END AS new_status
  FROM assets
), changes AS (
  SELECT 'contract' AS entity, id, 'start_date' AS field, c.start_date::VARCHAR AS old_value, e.start_date::VARCHAR AS new_value
  FROM crm_contracts c JOIN erp e ON trim(c.contract_number) = e.k
  UNION ALL
  SELECT 'contract', id, 'end_date', c.end_date::VARCHAR, e.end_date::VARCHAR
  FROM crm_contracts c JOIN erp e ON trim(c.contract_number) = e.k
  UNION ALL
  SELECT 'asset', id, 'contract_id', a.contract_id, link FROM crm_assets a JOIN links l ON trim(a.name) = l.asset_id
  UNION ALL
  SELECT 'asset', id, 'asset_status', a.asset_status, new_status
  FROM crm_assets a JOIN status s ON trim(a.name) = s.asset_id WHERE new_status IS NOT NULL
)
FROM changes WHERE old_value IS DISTINCT FROM new_value
