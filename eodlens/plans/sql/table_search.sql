-- uses: security_flows
-- Common buys whose searchable text contains "00", ignoring case.
WITH common AS (
    SELECT trade_date, security_code, security_name, foreign_net, trust_net,
           CAST(row_number() OVER (PARTITION BY trade_date ORDER BY trust_net DESC, security_code) AS INTEGER) AS rank
    FROM security_flows WHERE foreign_net > 0 AND trust_net > 0
)
SELECT * FROM common
WHERE contains(lower(concat_ws(' ', coalesce(security_code, ''), coalesce(security_name, ''),
                              CAST(foreign_net AS VARCHAR), CAST(trust_net AS VARCHAR))), '00')
