-- uses: quotes
-- One-minute bars; volume is the minute's largest cumulative volume minus
-- the largest earlier that day (0 before the first).
WITH b AS (SELECT *, date_trunc('minute', quote_time) AS bar_start FROM quotes),
bars AS (
    SELECT security_code, bar_start,
           arg_min(last_price, quote_time) FILTER (WHERE last_price IS NOT NULL) AS open,
           max(last_price) AS high, min(last_price) AS low,
           arg_max(last_price, quote_time) FILTER (WHERE last_price IS NOT NULL) AS close,
           max(total_volume) AS maxvol, CAST(count(*) AS INTEGER) AS updates
    FROM b GROUP BY 1, 2
)
SELECT security_code, bar_start, open, high, low, close,
       CAST(maxvol - coalesce((SELECT max(e.maxvol) FROM bars e
                                WHERE e.security_code = x.security_code
                                  AND CAST(e.bar_start AS DATE) = CAST(x.bar_start AS DATE)
                                  AND e.bar_start < x.bar_start), 0) AS BIGINT) AS volume,
       updates
FROM bars x
