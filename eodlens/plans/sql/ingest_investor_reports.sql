-- uses: investor_totals
SELECT * FROM investor_totals
