-- uses: market_daily
-- Traded value per day in units of 100 million, with the index change.
SELECT trade_date, {round:traded_value} AS traded_value_100m, index_change FROM market_daily
