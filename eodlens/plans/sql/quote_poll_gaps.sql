-- Consecutive distinct poll times of a day more than 300 seconds apart.
WITH p AS (SELECT DISTINCT CAST(polled_at AS DATE) AS poll_date, polled_at FROM quote_ticks),
g AS (SELECT poll_date, polled_at AS gap_start,
             lead(polled_at) OVER (PARTITION BY poll_date ORDER BY polled_at) AS gap_end FROM p)
SELECT poll_date, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM g WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 300000000
