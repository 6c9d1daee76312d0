-- The typed market_daily table: the latest fetch per month, Minguo dates,
-- strict integer counts (one bad row rejects the envelope), lenient
-- decimals for the index level and change.
WITH chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_date
                                     ORDER BY fetched_at DESC, report_id DESC) AS rn
        FROM turnover_reports) WHERE rn = 1
), env AS (
    SELECT report_id, fetched_at,
           CAST(json_extract(body, '$.fields') AS VARCHAR[]) AS fields,
           CAST(json_extract(body, '$.data') AS VARCHAR[][]) AS data,
           TRY_CAST(json_extract(body, '$.total') AS BIGINT) AS total
    FROM chosen
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), exploded AS (
    SELECT report_id, fetched_at, fields, unnest(data) AS r, generate_subscripts(data, 1) AS pos
    FROM env
    WHERE coalesce(total, -1) <> 0 AND data IS NOT NULL
      AND list_contains(fields, '日期') AND list_contains(fields, '成交股數')
      AND list_contains(fields, '成交金額') AND list_contains(fields, '成交筆數')
      AND list_contains(fields, '發行量加權股價指數') AND list_contains(fields, '漲跌點數')
), typed AS (
    SELECT report_id, fetched_at, pos,
           trim(r[list_position(fields, '日期')]) AS d,
           trim(replace(r[list_position(fields, '成交股數')], ',', '')) AS sh,
           trim(replace(r[list_position(fields, '成交金額')], ',', '')) AS va,
           trim(replace(r[list_position(fields, '成交筆數')], ',', '')) AS tc,
           trim(replace(r[list_position(fields, '發行量加權股價指數')], ',', '')) AS ic,
           trim(replace(r[list_position(fields, '漲跌點數')], ',', '')) AS ch
    FROM exploded
), dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(d, '[0-9]{1,3}/[0-9]{1,2}/[0-9]{1,2}')
                THEN try_strptime(CAST(CAST(split_part(d, '/', 1) AS INTEGER) + 1911 AS VARCHAR)
                                  || '/' || split_part(d, '/', 2) || '/' || split_part(d, '/', 3), '%Y/%m/%d')
           END AS ts
    FROM typed
), judged AS (
    SELECT *, bool_or(ts IS NULL
                      OR NOT coalesce(regexp_full_match(sh, '[+-]?[0-9]+'), false)
                      OR NOT coalesce(regexp_full_match(va, '[+-]?[0-9]+'), false)
                      OR NOT coalesce(regexp_full_match(tc, '[+-]?[0-9]+'), false))
                  OVER (PARTITION BY report_id) AS bad
    FROM dated
)
SELECT CAST(ts AS DATE) AS trade_date, CAST(sh AS BIGINT) AS traded_shares,
       CAST(va AS BIGINT) AS traded_value, CAST(tc AS BIGINT) AS trade_count,
       CASE WHEN regexp_full_match(ic, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(ic AS DOUBLE) END AS index_close,
       CASE WHEN regexp_full_match(ch, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(ch AS DOUBLE) END AS index_change
FROM (
    SELECT *, row_number() OVER (PARTITION BY ts ORDER BY fetched_at DESC, report_id DESC, pos DESC) AS rn
    FROM judged WHERE NOT bad) WHERE rn = 1
