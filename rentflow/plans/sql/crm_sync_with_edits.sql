WITH fields(entity, field, kind) AS (VALUES
  ('contract', 'contract_number', 'text'), ('contract', 'start_date', 'date'), ('contract', 'end_date', 'date'),
  ('contract', 'period_months', 'int'), ('asset', 'name', 'text'), ('asset', 'serial_number', 'text'),
  ('asset', 'product_code', 'text'), ('asset', 'contract_id', 'text'), ('asset', 'asset_status', 'text')),
stored AS (
  SELECT 'contract' AS entity, id, field, value FROM (
    SELECT id, contract_number, CAST(start_date AS VARCHAR) AS start_date, CAST(end_date AS VARCHAR) AS end_date,
           CAST(period_months AS VARCHAR) AS period_months FROM crm_contracts)
  UNPIVOT INCLUDE NULLS (value FOR field IN (contract_number, start_date, end_date, period_months))
  UNION ALL
  SELECT 'asset', id, field, value FROM (SELECT id, name, serial_number, product_code, contract_id, asset_status FROM crm_assets)
  UNPIVOT INCLUDE NULLS (value FOR field IN (name, serial_number, product_code, contract_id, asset_status))),
last_edit AS (
  SELECT e.entity, e.record_id AS id, e.field, e.new_value
  FROM crm_edits e JOIN fields USING (entity, field)
  WHERE e.new_value IS NULL OR kind = 'text'
     OR (kind = 'int' AND regexp_full_match(e.new_value, '[0-9]+'))
     OR (kind = 'date' AND regexp_full_match(e.new_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(e.new_value AS DATE) IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY e.entity, e.record_id, e.field ORDER BY e.edited_at DESC, e.edit_id DESC) = 1),
edited AS (
  SELECT s.entity, s.id, s.field, CASE WHEN e.id IS NOT NULL THEN e.new_value ELSE s.value END AS value, e.id IS NOT NULL AS edited
  FROM stored s LEFT JOIN last_edit e USING (entity, id, field)),
approved AS (
  SELECT trim(contract_id) AS code, start_date, end_date FROM contracts WHERE trim(status) = '3' AND trim(contract_id) <> ''),
numbers AS (SELECT id, trim(value) AS code FROM edited WHERE entity = 'contract' AND field = 'contract_number'),
names AS (SELECT id, trim(value) AS code FROM edited WHERE entity = 'asset' AND field = 'name'),
latest AS (
  SELECT trim(asset_id) AS asset, trim(contract_id) AS code, upper(trim(direction)) AS direction
  FROM movements WHERE asset_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trim(asset_id)
    ORDER BY moved_on DESC NULLS LAST, seq DESC NULLS LAST, row_id DESC NULLS LAST) = 1),
crm_ids AS (SELECT code, min(id) AS crm_id FROM numbers WHERE code IS NOT NULL GROUP BY code),
synced AS (
  SELECT 'contract' AS entity, n.id, f.field,
         CAST(CASE f.field WHEN 'start_date' THEN a.start_date ELSE a.end_date END AS VARCHAR) AS value
  FROM numbers n JOIN approved a USING (code), (VALUES ('start_date'), ('end_date')) f(field)
  UNION ALL
  SELECT 'asset', n.id, 'contract_id', c.crm_id
  FROM names n JOIN latest l ON l.asset = n.code AND l.direction = 'E' JOIN approved a ON a.code = l.code
  LEFT JOIN crm_ids c ON c.code = l.code
  UNION ALL
  SELECT 'asset', n.id, 'asset_status', CASE WHEN upper(s.status) LIKE '%INATIV%' THEN 'Baixado'
           WHEN upper(s.status) LIKE '%INDISPON%' THEN 'Locado' ELSE 'Disponível' END
  FROM names n JOIN assets s ON trim(s.asset_id) = n.code
  WHERE upper(s.status) LIKE '%INATIV%' OR upper(s.status) LIKE '%DISPON%')
SELECT e.entity, e.id, e.field, CASE WHEN s.id IS NOT NULL THEN s.value ELSE e.value END AS value,
       CASE WHEN s.id IS NOT NULL THEN 'erp' WHEN e.edited THEN 'edit' ELSE 'crm' END AS set_by
FROM edited e LEFT JOIN synced s USING (entity, id, field)
