-- uses: quotes
SELECT * FROM quotes
