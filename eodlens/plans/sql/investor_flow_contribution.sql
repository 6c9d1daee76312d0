-- uses: security_flows
-- Each net-bought security's share of the day's foreign net buying.
SELECT trade_date, security_code, security_name, foreign_net,
       foreign_net / sum(foreign_net) OVER (PARTITION BY trade_date) AS share,
       CAST(row_number() OVER (PARTITION BY trade_date ORDER BY foreign_net DESC, security_code) AS INT) AS rank,
       sum(foreign_net) OVER (PARTITION BY trade_date ORDER BY foreign_net DESC, security_code
                              ROWS UNBOUNDED PRECEDING)
           / sum(foreign_net) OVER (PARTITION BY trade_date) AS cumulative_share
FROM security_flows WHERE foreign_net > 0
