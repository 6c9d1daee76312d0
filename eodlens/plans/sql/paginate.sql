-- uses: security_flows
-- The first ten ranked common buys of the newest trading day.
WITH common AS (
    SELECT trade_date, security_code, security_name, foreign_net, trust_net,
           CAST(row_number() OVER (PARTITION BY trade_date ORDER BY trust_net DESC, security_code) AS INTEGER) AS rank
    FROM security_flows WHERE foreign_net > 0 AND trust_net > 0
)
SELECT * FROM common
WHERE trade_date = (SELECT max(trade_date) FROM security_flows) AND rank > 0 AND rank <= 10
