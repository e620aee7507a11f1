-- Peak requests per sliding minute (windows every 10 s, epoch aligned) per tenant and day.
-- A row at time t lies in the six windows starting at floor10(t) - 10 j, j = 0..5.
WITH starts AS (
    SELECT r.tenant_id, floor(epoch_us(r.ts) / 10000000) * 10 - 10 * j.j AS s
    FROM request_log r CROSS JOIN range(6) AS j(j)
), counts AS (
    SELECT tenant_id, s, count(*) AS n FROM starts GROUP BY tenant_id, s
), per_day AS (
    SELECT c.tenant_id, CAST(make_timestamp(CAST(c.s * 1000000 AS BIGINT)) AS DATE) AS day,
           max(c.n) AS peak,
           count(*) FILTER (WHERE t.rate_per_minute IS NOT NULL AND c.n > t.rate_per_minute)
               AS over_cap_windows
    FROM counts c LEFT JOIN tenants t ON t.tenant_id = c.tenant_id
    GROUP BY 1, 2
), days AS (
    SELECT tenant_id, CAST(ts AS DATE) AS day, count(*) AS requests
    FROM request_log GROUP BY 1, 2
)
SELECT d.tenant_id, d.day, d.requests, coalesce(p.peak, 0) AS peak,
       coalesce(p.over_cap_windows, 0) AS over_cap_windows
FROM days d LEFT JOIN per_day p ON p.tenant_id = d.tenant_id AND p.day = d.day
