-- uses: investor_totals
-- Stated net per class and day in units of 100 million.
SELECT trade_date, investor, {round:net_amount} AS net_100m FROM investor_totals
