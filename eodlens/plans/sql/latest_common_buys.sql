-- uses: security_flows
-- Common buys of the latest trading day within five days up to the newest
-- landed request date.
WITH req AS (
    SELECT CAST(max(try_strptime(request_date, '%Y%m%d')) AS DATE) AS d FROM flow_reports
), t AS (
    SELECT max(trade_date) AS day FROM security_flows, req
    WHERE trade_date BETWEEN req.d - 4 AND req.d
), common AS (
    SELECT trade_date, security_code, security_name, foreign_net, trust_net,
           CAST(row_number() OVER (PARTITION BY trade_date ORDER BY trust_net DESC, security_code) AS INTEGER) AS rank
    FROM security_flows WHERE foreign_net > 0 AND trust_net > 0
)
SELECT common.* FROM common, t WHERE common.trade_date = t.day
