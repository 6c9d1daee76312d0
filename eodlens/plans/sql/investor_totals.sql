-- The typed investor_totals table: the latest fetch per request_date,
-- strict integer amounts (one bad amount rejects the envelope), labels
-- trimmed, the total row kept.
WITH chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_date
                                     ORDER BY fetched_at DESC, report_id DESC) AS rn
        FROM investor_reports) WHERE rn = 1
), env AS (
    SELECT report_id, fetched_at,
           json_extract_string(body, '$.date') AS env_date,
           CAST(json_extract(body, '$.fields') AS VARCHAR[]) AS fields,
           CAST(json_extract(body, '$.data') AS VARCHAR[][]) AS data,
           TRY_CAST(json_extract(body, '$.total') AS BIGINT) AS total
    FROM chosen
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), exploded AS (
    SELECT report_id, fetched_at, env_date, fields, unnest(data) AS r, generate_subscripts(data, 1) AS pos
    FROM env
    WHERE coalesce(total, -1) <> 0 AND data IS NOT NULL
      AND list_contains(fields, '單位名稱') AND list_contains(fields, '買進金額')
      AND list_contains(fields, '賣出金額') AND list_contains(fields, '買賣差額')
), typed AS (
    SELECT report_id, fetched_at, pos,
           CAST(try_strptime(env_date, '%Y%m%d') AS DATE) AS trade_date,
           regexp_replace(r[list_position(fields, '單位名稱')], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS investor,
           trim(replace(r[list_position(fields, '買進金額')], ',', '')) AS b,
           trim(replace(r[list_position(fields, '賣出金額')], ',', '')) AS s,
           trim(replace(r[list_position(fields, '買賣差額')], ',', '')) AS n
    FROM exploded
), judged AS (
    SELECT *, bool_or(NOT (coalesce(regexp_full_match(b, '[+-]?[0-9]+'), false)
                           AND coalesce(regexp_full_match(s, '[+-]?[0-9]+'), false)
                           AND coalesce(regexp_full_match(n, '[+-]?[0-9]+'), false))
                      OR trade_date IS NULL) OVER (PARTITION BY report_id) AS bad
    FROM typed
)
SELECT trade_date, investor, CAST(b AS BIGINT) AS buy_amount, CAST(s AS BIGINT) AS sell_amount,
       CAST(n AS BIGINT) AS net_amount
FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_date, investor
                                 ORDER BY fetched_at DESC, report_id DESC, pos DESC) AS rn
    FROM judged WHERE NOT bad) WHERE rn = 1
