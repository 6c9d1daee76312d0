-- uses: quotes_on_time
SELECT * FROM quotes_on_time
