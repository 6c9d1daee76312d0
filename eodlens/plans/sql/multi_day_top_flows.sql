-- uses: security_flows
-- Per day, investor class and side, the top 50 of five-day accumulated net.
WITH cal AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no
    FROM (SELECT DISTINCT trade_date FROM security_flows)
), f AS (SELECT s.*, c.day_no FROM security_flows s JOIN cal c USING (trade_date)),
rolled AS (
    SELECT trade_date, security_code, security_name,
           sum(foreign_net) OVER w AS foreign_nd, sum(trust_net) OVER w AS trust_nd
    FROM f WINDOW w AS (PARTITION BY security_code ORDER BY day_no RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
), longer AS (
    SELECT trade_date, security_code, security_name, 'foreign' AS investor, foreign_nd AS net_nd FROM rolled
    UNION ALL
    SELECT trade_date, security_code, security_name, 'trust', trust_nd FROM rolled
), base AS (
    SELECT *,
           row_number() OVER (PARTITION BY trade_date, investor ORDER BY net_nd DESC, security_code) AS rd,
           row_number() OVER (PARTITION BY trade_date, investor ORDER BY net_nd ASC, security_code) AS ra
    FROM longer WHERE net_nd IS NOT NULL AND net_nd <> 0
)
SELECT trade_date, investor, 'buy' AS side, CAST(rd AS INTEGER) AS rank, security_code, security_name,
       CAST(net_nd AS BIGINT) AS net_nd FROM base WHERE rd <= 50
UNION ALL
SELECT trade_date, investor, 'sell', CAST(ra AS INTEGER), security_code, security_name,
       CAST(net_nd AS BIGINT) FROM base WHERE ra <= 50
