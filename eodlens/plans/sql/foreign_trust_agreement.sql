-- uses: security_flows
-- Per day, direction agreement of the two classes over securities where
-- both nets are non-zero.
SELECT trade_date, count(*) AS securities,
       count(*) FILTER (WHERE foreign_net > 0 AND trust_net > 0) AS both_bought,
       count(*) FILTER (WHERE foreign_net < 0 AND trust_net < 0) AS both_sold,
       count(*) FILTER (WHERE foreign_net > 0 AND trust_net < 0) AS foreign_bought_trust_sold,
       count(*) FILTER (WHERE foreign_net < 0 AND trust_net > 0) AS foreign_sold_trust_bought,
       (count(*) FILTER (WHERE foreign_net > 0 AND trust_net > 0)
        + count(*) FILTER (WHERE foreign_net < 0 AND trust_net < 0)) / count(*) AS agreement_share
FROM security_flows
WHERE foreign_net IS NOT NULL AND trust_net IS NOT NULL AND foreign_net <> 0 AND trust_net <> 0
GROUP BY trade_date
