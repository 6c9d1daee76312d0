-- uses: security_flows
-- Per day, securities with negative foreign and trust nets, most sold by
-- trusts first, ties by code.
SELECT trade_date, security_code, security_name, foreign_net, trust_net,
       CAST(row_number() OVER (PARTITION BY trade_date ORDER BY trust_net ASC, security_code) AS INTEGER) AS rank
FROM security_flows WHERE foreign_net < 0 AND trust_net < 0
