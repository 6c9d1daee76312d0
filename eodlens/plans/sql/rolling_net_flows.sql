-- uses: security_flows
-- Net shares over the last 5 market dates per security and day.
WITH cal AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no
    FROM (SELECT DISTINCT trade_date FROM security_flows)
), f AS (SELECT s.*, c.day_no FROM security_flows s JOIN cal c USING (trade_date))
SELECT trade_date, security_code,
       CAST(sum(foreign_net) OVER w AS BIGINT) AS foreign_net_nd,
       CAST(sum(trust_net) OVER w AS BIGINT) AS trust_net_nd,
       CAST(count(*) OVER w AS INTEGER) AS days_present
FROM f WINDOW w AS (PARTITION BY security_code ORDER BY day_no RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
