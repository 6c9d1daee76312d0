-- uses: security_flows
-- Each of the 24 levels of the cube added up from the flow rows themselves.
WITH placed AS (
    SELECT f.*, coalesce(nullif(lower(trim(m.market, ' 　')), ''), '未分類') AS market,
           coalesce(nullif(trim(m.sector, ' 　'), ''), '未分類') AS sector
    FROM security_flows f LEFT JOIN security_master m USING (security_code)
), levels AS (
    SELECT * FROM (VALUES ('day'), ('month'), (NULL)) k(kind) CROSS JOIN (VALUES ('market'), (NULL)) a(m)
    CROSS JOIN (VALUES ('sector'), (NULL)) b(s) CROSS JOIN (VALUES ('segment'), (NULL)) c(g)
)
SELECT coalesce(nullif(concat_ws('+', kind, m, s, g), ''), 'total') AS level,
       CASE kind WHEN 'day' THEN strftime(trade_date, '%Y-%m-%d') WHEN 'month' THEN strftime(trade_date, '%Y-%m') ELSE 'all' END AS period,
       CASE WHEN m IS NULL THEN 'all' ELSE market END AS market,
       CASE WHEN s IS NULL THEN 'all' ELSE sector END AS sector,
       CASE WHEN g IS NULL THEN 'all' ELSE segment END AS segment,
       CAST(sum(foreign_net) AS BIGINT) AS foreign_net_total, CAST(sum(trust_net) AS BIGINT) AS trust_net_total,
       count(DISTINCT security_code) AS securities
FROM placed CROSS JOIN levels GROUP BY 1, 2, 3, 4, 5
