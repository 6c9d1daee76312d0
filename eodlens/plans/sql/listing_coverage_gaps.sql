-- uses: security_flows, market_daily
-- Every security and every trading day judged one by one, then joined to runs.
WITH days AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS no FROM market_daily
    WHERE trade_date BETWEEN (SELECT min(trade_date) FROM security_flows) AND (SELECT max(trade_date) FROM security_flows)
), codes AS (
    SELECT security_code FROM security_master UNION SELECT security_code FROM security_flows WHERE security_code IS NOT NULL
), judged AS (
    SELECT c.security_code, d.trade_date, d.no,
           m.listed_on <= d.trade_date AND (m.delisted_on IS NULL OR m.delisted_on > d.trade_date) AS listed,
           f.trade_date IS NOT NULL AS seen
    FROM codes c CROSS JOIN days d
    LEFT JOIN security_master m USING (security_code)
    LEFT JOIN security_flows f ON f.security_code = c.security_code AND f.trade_date = d.trade_date
), bad AS (
    SELECT *, CASE WHEN seen THEN 'unexpected' ELSE 'missing' END AS state FROM judged
    WHERE coalesce(listed, false) <> seen
), runs AS (
    SELECT *, no - row_number() OVER (PARTITION BY security_code, state ORDER BY no) AS run FROM bad
)
SELECT security_code, min(trade_date) AS gap_from, max(trade_date) AS gap_to, state,
       CAST(count(*) AS INTEGER) AS trading_days
FROM runs GROUP BY security_code, state, run
