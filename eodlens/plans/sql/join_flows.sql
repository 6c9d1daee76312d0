-- uses: security_flows
-- The non-zero foreign list inner-joined with the non-zero trust list.
SELECT l.trade_date, l.security_code, l.security_name, l.foreign_net, r.trust_net
FROM (SELECT * FROM security_flows WHERE foreign_net IS NOT NULL AND foreign_net <> 0) l
JOIN (SELECT * FROM security_flows WHERE trust_net IS NOT NULL AND trust_net <> 0) r
  ON l.trade_date = r.trade_date AND l.security_code = r.security_code
