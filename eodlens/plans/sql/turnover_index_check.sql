-- uses: market_daily
-- Days whose index change is missing or differs from the close-to-close move.
WITH d AS (
    SELECT trade_date, index_close, index_change,
           lag(index_close) OVER (ORDER BY trade_date) AS prev_close,
           row_number() OVER (ORDER BY trade_date) AS n
    FROM market_daily
)
SELECT trade_date, index_close, prev_close, index_change,
       round(index_close - prev_close, 2) AS expected_change
FROM d
WHERE n > 1 AND (index_change IS NULL
                 OR abs(index_change - round(index_close - prev_close, 2)) > 0.005)
