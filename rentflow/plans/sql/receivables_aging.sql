WITH i AS (
  SELECT nullif(trim(customer_id), '') AS customer_id, customer_name, row_id, coalesce(amount, 0) AS amount,
         coalesce(trim(settled) = 'S', false) AS settled, date_diff('day', due_on, DATE '2026-09-30') AS late
  FROM invoices
)
SELECT o.customer_id,
       (SELECT arg_max_null(customer_name, row_id) FROM i WHERE i.customer_id = o.customer_id) AS customer_name,
       count(*) AS invoices,
       coalesce(sum(amount) FILTER (late <= 0), 0) AS not_due,
       coalesce(sum(amount) FILTER (late BETWEEN 1 AND 30), 0) AS days_1_30,
       coalesce(sum(amount) FILTER (late BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(amount) FILTER (late BETWEEN 61 AND 90), 0) AS days_61_90,
       coalesce(sum(amount) FILTER (late > 90), 0) AS over_90,
       coalesce(sum(amount) FILTER (late IS NULL), 0) AS undated, sum(amount) AS total
FROM i AS o WHERE NOT settled GROUP BY o.customer_id
