-- Usage ledger: requests, errors, points and bytes per tenant, endpoint and UTC day.
SELECT tenant_id, endpoint, CAST(ts AS DATE) AS day,
       count(*) AS requests,
       count(*) FILTER (WHERE status >= 400) AS errors,
       sum(n_points) AS points,
       sum(body_bytes) AS bytes
FROM request_log
GROUP BY tenant_id, endpoint, CAST(ts AS DATE)
