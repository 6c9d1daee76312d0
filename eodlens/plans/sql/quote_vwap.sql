-- uses: quotes
-- Volume-weighted price of priced updates with a positive trade size.
SELECT security_code, CAST(quote_time AS DATE) AS trade_date,
       sum(last_price * trade_volume) FILTER (WHERE last_price IS NOT NULL AND trade_volume > 0)
         / sum(trade_volume) FILTER (WHERE last_price IS NOT NULL AND trade_volume > 0) AS vwap,
       CAST(coalesce(sum(trade_volume) FILTER (WHERE last_price IS NOT NULL AND trade_volume > 0), 0) AS BIGINT) AS traded_lots
FROM quotes GROUP BY 1, 2
