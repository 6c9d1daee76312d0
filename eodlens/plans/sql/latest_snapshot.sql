-- uses: security_flows
-- For every calendar date of the landed requests, the latest trading day
-- with flow rows at most four days earlier.
WITH bounds AS (
    SELECT CAST(min(try_strptime(request_date, '%Y%m%d')) AS DATE) AS lo,
           CAST(max(try_strptime(request_date, '%Y%m%d')) AS DATE) AS hi
    FROM flow_reports
), cal AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS as_of FROM bounds
), days AS (SELECT DISTINCT trade_date FROM security_flows)
SELECT c.as_of, max(d.trade_date) AS trade_date
FROM cal c LEFT JOIN days d ON d.trade_date BETWEEN c.as_of - 4 AND c.as_of
GROUP BY c.as_of
