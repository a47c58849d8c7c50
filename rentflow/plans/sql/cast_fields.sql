WITH t AS (
  SELECT asset_id, nullif(purchased_on, '') AS d, nullif(total_cost, '') AS c, nullif(invoice_number, '') AS i,
         nullif(life_months, '') AS l
  FROM asset_register
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(d), '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d{1,6})?)?')
         THEN try_cast(trim(d) AS TIMESTAMP) END AS purchased_on,
    CASE WHEN regexp_full_match(trim(c), '[+-]?\d+(\.\d+)?') THEN try_cast(trim(c) AS DECIMAL(18,2)) END AS total_cost,
    CASE WHEN regexp_full_match(trim(i), '[+-]?\d+') THEN try_cast(trim(i) AS BIGINT) END AS invoice_number,
    CASE WHEN regexp_full_match(trim(l), '[+-]?\d+') THEN try_cast(trim(l) AS INTEGER) END AS life_months
  FROM t
)
SELECT asset_id, purchased_on, total_cost, invoice_number, life_months,
       list_filter([CASE WHEN d IS NOT NULL AND purchased_on IS NULL THEN 'purchased_on' END,
                    CASE WHEN c IS NOT NULL AND total_cost IS NULL THEN 'total_cost' END,
                    CASE WHEN i IS NOT NULL AND invoice_number IS NULL THEN 'invoice_number' END,
                    CASE WHEN l IS NOT NULL AND life_months IS NULL THEN 'life_months' END], lambda x: x IS NOT NULL) AS bad_fields
FROM typed
