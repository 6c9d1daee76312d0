-- uses: security_flows
-- Per day and segment: net totals, row count, buyers and sellers.
SELECT trade_date, segment,
       CAST(sum(foreign_net) AS BIGINT) AS foreign_net_total,
       CAST(sum(trust_net) AS BIGINT) AS trust_net_total,
       count(*) AS securities,
       count(*) FILTER (WHERE foreign_net > 0) AS foreign_buyers,
       count(*) FILTER (WHERE foreign_net < 0) AS foreign_sellers
FROM security_flows GROUP BY trade_date, segment
