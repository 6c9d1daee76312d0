-- uses: security_flows
-- Net shares per day and sector; securities without one count as 未分類.
SELECT f.trade_date,
       coalesce(nullif(trim(m.sector, ' 　'), ''), '未分類') AS sector,
       CAST(sum(f.foreign_net) AS BIGINT) AS foreign_net_total,
       CAST(sum(f.trust_net) AS BIGINT) AS trust_net_total,
       count(*) AS securities
FROM security_flows f LEFT JOIN security_master m USING (security_code)
GROUP BY 1, 2
