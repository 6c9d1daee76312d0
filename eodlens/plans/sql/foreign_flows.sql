-- uses: security_flows
-- Per day, the foreign net ranking (side all), its first 50 (buy) and the
-- 50 most negative (sell); null and zero nets dropped; ties by code.
WITH base AS (
    SELECT trade_date, security_code, security_name, foreign_net,
           row_number() OVER (PARTITION BY trade_date ORDER BY foreign_net DESC, security_code) AS rd,
           row_number() OVER (PARTITION BY trade_date ORDER BY foreign_net ASC, security_code) AS ra
    FROM security_flows WHERE foreign_net IS NOT NULL AND foreign_net <> 0
)
SELECT trade_date, 'all' AS side, CAST(rd AS INTEGER) AS rank, security_code, security_name, foreign_net FROM base
UNION ALL
SELECT trade_date, 'buy', CAST(rd AS INTEGER), security_code, security_name, foreign_net FROM base WHERE rd <= 50
UNION ALL
SELECT trade_date, 'sell', CAST(ra AS INTEGER), security_code, security_name, foreign_net FROM base WHERE ra <= 50
