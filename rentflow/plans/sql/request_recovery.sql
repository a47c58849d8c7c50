WITH answers AS (
  SELECT request_id,
         count(*) FILTER (http_status BETWEEN 200 AND 299) AS orders,
         arg_min(struct_pack(body := body), (sent_at, reply_id)) FILTER (http_status BETWEEN 200 AND 299) AS accepted,
         arg_max(struct_pack(body := body), (sent_at, reply_id)) FILTER (http_status NOT BETWEEN 200 AND 299) AS refused
  FROM erp_replies GROUP BY request_id),
judged AS (
  SELECT o.*, coalesce(a.orders, 0) AS orders, a.accepted, a.refused, o.status IN ('pendente', 'processando') AS unsettled,
         regexp_extract(replace(a.accepted.body, chr(160), ' '), '(?i)\bOS[:\s#]*([0-9]+)', 1) AS number
  FROM outbox o LEFT JOIN answers a USING (request_id))
SELECT request_id,
       CASE WHEN unsettled IS NOT TRUE THEN status WHEN orders > 0 THEN 'criada' WHEN refused IS NOT NULL THEN 'erro' ELSE 'pendente' END AS status,
       CASE WHEN unsettled IS NOT TRUE THEN order_number WHEN orders > 0 THEN coalesce(nullif(number, ''), 'N/A')
            WHEN refused IS NOT NULL THEN NULL ELSE order_number END AS order_number,
       CASE WHEN unsettled IS NOT TRUE THEN error WHEN orders > 0 THEN NULL WHEN refused IS NOT NULL THEN refused.body ELSE error END AS error,
       orders
FROM judged
