-- uses: security_flows
SELECT * FROM security_flows
