with clean as (
    select trim(asset_id) as asset_id,
           case when regexp_matches(trim(purchased_on), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                then try_cast(substr(trim(purchased_on), 1, 10) as date)
                when regexp_matches(trim(purchased_on), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                then try_cast(try_strptime(trim(purchased_on), '%d/%m/%Y') as date) end as purchased_on,
           case when regexp_matches(trim(entered_on), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                then try_cast(substr(trim(entered_on), 1, 10) as date)
                when regexp_matches(trim(entered_on), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                then try_cast(try_strptime(trim(entered_on), '%d/%m/%Y') as date) end as entered_on,
           case when regexp_matches(trim(total_cost), '^-?[0-9]+(\.[0-9]+)?$') then cast(trim(total_cost) as decimal(18,2)) end as total_cost,
           case when regexp_matches(trim(purchase_cost), '^-?[0-9]+(\.[0-9]+)?$') then cast(trim(purchase_cost) as decimal(18,2)) end as purchase_cost,
           case when regexp_matches(trim(parts_cost), '^-?[0-9]+(\.[0-9]+)?$') then cast(trim(parts_cost) as decimal(18,2)) end as parts_cost,
           case when regexp_matches(trim(tax_cost), '^-?[0-9]+(\.[0-9]+)?$') then cast(trim(tax_cost) as decimal(18,2)) end as tax_cost,
           case when regexp_matches(trim(instalment_amount), '^-?[0-9]+(\.[0-9]+)?$') then cast(trim(instalment_amount) as decimal(18,2)) end as instalment_amount,
           case when regexp_matches(trim(life_months), '^-?[0-9]+(\.[0-9]+)?$') then cast(trim(life_months) as double) end as life_months,
           case when regexp_matches(trim(booked_depreciation), '^-?[0-9]+(\.[0-9]+)?$') then cast(trim(booked_depreciation) as decimal(18,2)) end as booked_depreciation,
           case when regexp_matches(trim(booked_net), '^-?[0-9]+(\.[0-9]+)?$') then cast(trim(booked_net) as decimal(18,2)) end as booked_net,
           description
    from asset_register
    where asset_id is not null and trim(asset_id) <> ''
),
life as (
    select asset_id, purchased_on, total_cost,
           coalesce(nullif(coalesce(cast(trunc(life_months) as integer),
                    case when upper(description) like '%SAMSUNG%' or upper(description) like '%IPHONE%'
                           or upper(description) like '%SMARTPHONE%' or upper(description) like '%MOTOROLA%'
                         then 24 else 60 end), 0), 60) as life
    from clean
), m AS (
  SELECT DISTINCT row_id, trim(asset_id) AS asset_id, trim(contract_id) AS contract_id, plan,
         upper(trim(direction)) AS direction, moved_on, seq
  FROM movements WHERE trim(asset_id) <> '' AND moved_on IS NOT NULL
), n AS (
  SELECT *, lead(moved_on) OVER w AS ended_on, lead(direction) OVER w AS ended_by
  FROM m WINDOW w AS (PARTITION BY asset_id ORDER BY moved_on, seq NULLS FIRST, row_id)
), spans AS (
  SELECT nullif(n.contract_id, '') AS contract_id, l.total_cost AS cost, l.life,
         unnest([{'sign': -1, 'months': date_diff('month', l.purchased_on, n.moved_on)},
                 {'sign': 1, 'months': date_diff('month', l.purchased_on, coalesce(n.ended_on, DATE '2026-09-30'))}]) AS x, n.row_id, l.purchased_on
  FROM n LEFT JOIN life l USING (asset_id) WHERE n.direction = 'E'
), lost AS (
  -- Half a cent is added before rounding down: costs are whole cents and only values above 0 count.
  SELECT contract_id, x.sign * coalesce(greatest(least(cost, cast(
    (cast(cost * 100 as hugeint) * greatest(x.months, 0) * 2 + life) // (2 * life) as decimal(38,0)) / 100), 0), 0) AS wear
  FROM spans
), parts AS (
  SELECT nullif(trim(contract_id), '') AS contract_id, amount AS invoiced, 0 AS bills,
         CASE WHEN nullif(trim(contract_id), '') IS NULL THEN 0 WHEN instalment = 1 THEN amount * 0.10 ELSE amount * 0.01 END AS commission, 0 AS wear
  FROM invoices
  UNION ALL SELECT nullif(trim(contract_id), ''), 0, amount, 0, 0 FROM payables
  UNION ALL SELECT contract_id, 0, 0, 0, wear FROM lost
)
SELECT contract_id, coalesce(sum(invoiced), 0) AS invoiced, coalesce(sum(bills), 0) AS supplier_bills,
       coalesce(sum(commission), 0) AS commission, coalesce(sum(wear), 0) AS wear,
       coalesce(sum(invoiced), 0) - coalesce(sum(bills), 0) - coalesce(sum(commission), 0) - coalesce(sum(wear), 0) AS result
FROM parts GROUP BY contract_id
