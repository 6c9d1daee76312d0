-- uses: quotes
SELECT market, security_code, security_name, last_price, trade_volume, total_volume, open_price,
       high_price, low_price, prev_close, quote_time
FROM (SELECT *, row_number() OVER (PARTITION BY security_code ORDER BY quote_time DESC) AS rn FROM quotes)
WHERE rn = 1
