-- Per arrival day: rows, exact re-deliveries, late rows and largest lag.
WITH d AS (
    SELECT CAST(received_at AS DATE) AS received_date,
           epoch_us(received_at) - epoch_us(polled_at) AS lag_us, *
    FROM quote_ticks
), copies AS (
    SELECT received_date, count(*) AS n FROM d
    GROUP BY received_date, received_at, polled_at, ex, c, n, z, tv, v, o, h, l, y, tlong, d.d, t
)
SELECT received_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - (SELECT sum(1) FROM copies c WHERE c.received_date = d.received_date) AS BIGINT) AS duplicate_rows,
       CAST(count(*) FILTER (WHERE lag_us > 600000000) AS BIGINT) AS late_rows,
       max(lag_us) / 1e6 AS max_lag_seconds
FROM d GROUP BY received_date
