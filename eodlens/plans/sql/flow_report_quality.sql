-- Per landed flow fetch: status, data rows, unparsable net cells, total check.
WITH p AS (
    SELECT report_id, request_date, segment, fetched_at, body,
           coalesce(body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT', false) AS ok_json
    FROM flow_reports
), e AS (
    SELECT report_id, request_date, segment, ok_json,
           CASE WHEN ok_json THEN CAST(json_extract(body, '$.fields') AS VARCHAR[]) END AS fields,
           CASE WHEN ok_json AND json_type(json_extract(body, '$.data')) = 'ARRAY'
                THEN CAST(json_extract(body, '$.data') AS VARCHAR[][]) END AS data,
           CASE WHEN ok_json AND json_type(json_extract(body, '$.total')) IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(body, '$.total') AS BIGINT) END AS total,
           row_number() OVER (PARTITION BY request_date, segment ORDER BY fetched_at DESC, report_id DESC) AS rn
    FROM p
), idx AS (
    SELECT *, list_position(fields, '外陸資買賣超股數(不含外資自營商)') AS fi, list_position(fields, '投信買賣超股數') AS ti
    FROM e
)
SELECT report_id, request_date, segment,
       CASE WHEN NOT ok_json THEN 'bad_json'
            WHEN coalesce(total = 0, false) OR data IS NULL THEN 'no_data'
            WHEN NOT (coalesce(list_contains(fields, '證券代號'), false) AND coalesce(list_contains(fields, '證券名稱'), false)
                      AND fi IS NOT NULL AND ti IS NOT NULL) THEN 'missing_field'
            WHEN rn > 1 THEN 'superseded' ELSE 'ok' END AS status,
       CAST(coalesce(len(data), 0) AS INTEGER) AS data_rows,
       CAST(CASE WHEN fi IS NULL OR data IS NULL THEN 0
                 ELSE len(list_filter(data, lambda r: NOT coalesce(regexp_full_match(trim(replace(r[fi], ',', '')), '[+-]?[0-9]+')
                                                              AND TRY_CAST(trim(replace(r[fi], ',', '')) AS BIGINT) IS NOT NULL, false))) END AS INTEGER) AS bad_foreign,
       CAST(CASE WHEN ti IS NULL OR data IS NULL THEN 0
                 ELSE len(list_filter(data, lambda r: NOT coalesce(regexp_full_match(trim(replace(r[ti], ',', '')), '[+-]?[0-9]+')
                                                              AND TRY_CAST(trim(replace(r[ti], ',', '')) AS BIGINT) IS NOT NULL, false))) END AS INTEGER) AS bad_trust,
       CASE WHEN total IS NULL THEN NULL ELSE total = coalesce(len(data), 0) END AS total_matches
FROM idx
