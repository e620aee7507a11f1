-- Requests per tenant and UTC month, against the monthly plan limit.
SELECT r.tenant_id, strftime(r.ts, '%Y-%m') AS month, count(*) AS requests,
       t.max_requests_month AS "limit",
       CASE WHEN t.max_requests_month IS NULL OR t.max_requests_month = 0 THEN NULL
            ELSE count(*) * 100.0 / t.max_requests_month END AS pct
FROM request_log r LEFT JOIN tenants t ON t.tenant_id = r.tenant_id
GROUP BY r.tenant_id, strftime(r.ts, '%Y-%m'), t.max_requests_month
