-- Pauses of more than 300 s between a watched security's on-time polls, the
-- session's start (09:00) and its end (13:30).
WITH polls AS (
    SELECT DISTINCT c AS security_code, polled_at, CAST(polled_at AS DATE) AS d FROM quote_ticks
    WHERE received_at - polled_at <= INTERVAL 10 MINUTE
      AND CAST(polled_at AS TIME) BETWEEN TIME '09:00:00' AND TIME '13:30:00'
), sessions AS (
    SELECT security_code, d FROM watchlist JOIN (SELECT DISTINCT d FROM polls) ON added_on <= d
), moments AS (
    SELECT security_code, d, t, bool_or(polled) AS polled FROM (
        SELECT security_code, d, polled_at AS t, true AS polled FROM polls JOIN sessions USING (security_code, d)
        UNION ALL SELECT security_code, d, d + TIME '09:00:00', false FROM sessions
        UNION ALL SELECT security_code, d, d + TIME '13:30:00', false FROM sessions)
    GROUP BY ALL
), pairs AS (
    SELECT security_code, t AS gap_start, lead(t) OVER w AS gap_end, lead(polled) OVER w AS recovered
    FROM moments WINDOW w AS (PARTITION BY security_code, d ORDER BY t)
)
SELECT security_code, gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) / 1e6 AS gap_seconds, recovered
FROM pairs WHERE gap_end - gap_start > INTERVAL 300 SECOND
