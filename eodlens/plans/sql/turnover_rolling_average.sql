-- uses: market_daily
SELECT trade_date, traded_value,
       CASE WHEN count(*) OVER w5 = 5 THEN avg(CAST(traded_value AS DOUBLE)) OVER w5 END AS avg_5d,
       CASE WHEN count(*) OVER w20 = 20 THEN avg(CAST(traded_value AS DOUBLE)) OVER w20 END AS avg_20d
FROM market_daily
WINDOW w5 AS (ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w20 AS (ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
