-- uses: security_flows
-- Consecutive market days of positive nets ending at each row, stated
-- directly: the distance back to the latest market date before it on
-- which the security had no positive net (no row counts as not positive).
WITH cal AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no
    FROM (SELECT DISTINCT trade_date FROM security_flows)
), codes AS (SELECT DISTINCT security_code FROM security_flows),
grid AS (
    SELECT c.security_code, k.trade_date, k.day_no,
           coalesce(s.foreign_net > 0, false) AS fp, coalesce(s.trust_net > 0, false) AS tp,
           s.security_code IS NOT NULL AS present
    FROM codes c CROSS JOIN cal k
    LEFT JOIN security_flows s ON s.security_code = c.security_code AND s.trade_date = k.trade_date
)
SELECT g.trade_date, g.security_code,
       CAST(CASE WHEN g.fp THEN g.day_no - coalesce(
           (SELECT max(b.day_no) FROM grid b WHERE b.security_code = g.security_code
              AND b.day_no < g.day_no AND NOT b.fp), 0) ELSE 0 END AS INTEGER) AS foreign_streak,
       CAST(CASE WHEN g.tp THEN g.day_no - coalesce(
           (SELECT max(b.day_no) FROM grid b WHERE b.security_code = g.security_code
              AND b.day_no < g.day_no AND NOT b.tp), 0) ELSE 0 END AS INTEGER) AS trust_streak
FROM grid g WHERE g.present
