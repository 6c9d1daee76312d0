-- uses: security_flows
-- Runs of equal names per code in date order; a NULL name is a run of its own.
WITH marked AS (
    SELECT security_code, security_name, trade_date,
           lag(security_name) OVER (PARTITION BY security_code ORDER BY trade_date) AS prev_name,
           row_number() OVER (PARTITION BY security_code ORDER BY trade_date) AS n
    FROM security_flows
), starts AS (
    SELECT * FROM marked
    WHERE n = 1 OR security_name IS NULL OR prev_name IS NULL OR security_name <> prev_name
)
SELECT security_code, security_name, trade_date AS valid_from,
       CAST(lead(trade_date) OVER (PARTITION BY security_code ORDER BY trade_date) - 1 AS DATE) AS valid_to
FROM starts
