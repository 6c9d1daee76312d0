-- uses: investor_totals
-- Rows whose net is not buy minus sell; days whose total row disagrees with
-- the other rows' sums; days without a total row.
WITH per_day AS (
    SELECT trade_date,
           max(CASE WHEN investor = '合計' THEN 1 ELSE 0 END) AS has_total,
           CAST(sum(buy_amount) FILTER (WHERE investor <> '合計') AS BIGINT) AS s_buy,
           CAST(sum(sell_amount) FILTER (WHERE investor <> '合計') AS BIGINT) AS s_sell,
           CAST(sum(net_amount) FILTER (WHERE investor <> '合計') AS BIGINT) AS s_net,
           max(buy_amount) FILTER (WHERE investor = '合計') AS t_buy,
           max(sell_amount) FILTER (WHERE investor = '合計') AS t_sell,
           max(net_amount) FILTER (WHERE investor = '合計') AS t_net
    FROM investor_totals GROUP BY trade_date
)
SELECT trade_date, investor, 'net_mismatch' AS finding, 'net' AS measure,
       buy_amount - sell_amount AS expected, net_amount AS actual
FROM investor_totals WHERE net_amount <> buy_amount - sell_amount
UNION ALL
SELECT trade_date, '合計', 'total_mismatch', 'buy', s_buy, t_buy FROM per_day
WHERE has_total = 1 AND s_buy IS DISTINCT FROM t_buy
UNION ALL
SELECT trade_date, '合計', 'total_mismatch', 'sell', s_sell, t_sell FROM per_day
WHERE has_total = 1 AND s_sell IS DISTINCT FROM t_sell
UNION ALL
SELECT trade_date, '合計', 'total_mismatch', 'net', s_net, t_net FROM per_day
WHERE has_total = 1 AND s_net IS DISTINCT FROM t_net
UNION ALL
SELECT trade_date, '合計', 'total_mismatch', 'total', CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
FROM per_day WHERE has_total = 0
