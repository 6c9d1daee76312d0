-- uses: quotes
SELECT lower(trim(w.market)) AS market, q.security_code, q.security_name, q.last_price, q.trade_volume,
       q.total_volume, q.open_price, q.high_price, q.low_price, q.prev_close, q.quote_time
FROM quotes q JOIN watchlist w ON w.security_code = q.security_code
