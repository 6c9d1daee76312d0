-- uses: market_daily
-- Calendar dates from the first to the last trade date with neighbours.
WITH days AS (SELECT DISTINCT trade_date FROM market_daily),
cal AS (
    SELECT CAST(unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS DATE) AS cal_date
    FROM days
)
SELECT c.cal_date, d.trade_date IS NOT NULL AS is_trading,
       (SELECT max(trade_date) FROM days WHERE trade_date < c.cal_date) AS prev_trading_date,
       (SELECT min(trade_date) FROM days WHERE trade_date > c.cal_date) AS next_trading_date
FROM cal c LEFT JOIN days d ON d.trade_date = c.cal_date
