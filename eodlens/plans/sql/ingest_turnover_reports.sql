-- uses: market_daily
SELECT * FROM market_daily
