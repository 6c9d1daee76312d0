-- uses: security_flows
-- The maintained table equals the batch ingest over every fetch.
SELECT * FROM security_flows
