-- uses: investor_totals
SELECT trade_date, investor, net_amount,
       CAST(sum(net_amount) OVER (PARTITION BY investor ORDER BY trade_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_net
FROM investor_totals
