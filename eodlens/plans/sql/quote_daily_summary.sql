-- uses: quotes
-- Per security and day: the latest update's fields, the last traded price
-- as close, the percentage change and the update count.
WITH d AS (SELECT *, CAST(quote_time AS DATE) AS trade_date FROM quotes),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY security_code, trade_date ORDER BY quote_time DESC) AS rn FROM d)
    WHERE rn = 1
), closes AS (
    SELECT security_code, trade_date, last_price AS close FROM (
        SELECT *, row_number() OVER (PARTITION BY security_code, trade_date ORDER BY quote_time DESC) AS rn
        FROM d WHERE last_price IS NOT NULL) WHERE rn = 1
), counts AS (SELECT security_code, trade_date, CAST(count(*) AS INTEGER) AS updates FROM d GROUP BY 1, 2)
SELECT l.security_code, l.trade_date, l.open_price, l.high_price, l.low_price, c.close, l.prev_close,
       l.total_volume,
       CASE WHEN l.prev_close IS NOT NULL AND l.prev_close <> 0 AND c.close IS NOT NULL
            THEN (c.close - l.prev_close) / l.prev_close * 100 END AS change_pct,
       n.updates
FROM latest l JOIN counts n USING (security_code, trade_date)
LEFT JOIN closes c USING (security_code, trade_date)
