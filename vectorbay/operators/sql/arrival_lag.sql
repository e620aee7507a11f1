-- Per UTC hour of ts: rows, median lag (received_at - ts, in seconds), largest lag, rows
-- later than 600 seconds and rows received before their ts. The median is the lowest lag
-- with at least half of the hour's rows at or below it.
WITH lags AS (
    SELECT date_trunc('hour', ts) AS hour,
           epoch(received_at) - epoch(ts) AS lag
    FROM request_log
)
SELECT hour, count(*) AS rows, quantile_disc(lag, 0.5) AS p50_lag, max(lag) AS max_lag,
       count(*) FILTER (WHERE lag > 600) AS late_rows,
       count(*) FILTER (WHERE lag < 0) AS negative_lag
FROM lags GROUP BY hour
