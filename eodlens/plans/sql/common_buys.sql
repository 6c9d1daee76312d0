-- uses: security_flows
-- Per day, securities with positive foreign and trust nets, ranked by
-- trust net descending, ties by code.
SELECT trade_date, security_code, security_name, foreign_net, trust_net,
       CAST(row_number() OVER (PARTITION BY trade_date ORDER BY trust_net DESC, security_code) AS INTEGER) AS rank
FROM security_flows WHERE foreign_net > 0 AND trust_net > 0
