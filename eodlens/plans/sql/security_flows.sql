-- The typed security_flows table from landed flow envelopes: the latest
-- fetch per (request_date, segment), columns found by name, lenient
-- integer nets, one row per (trade_date, security_code).
WITH chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_date, segment
                                     ORDER BY fetched_at DESC, report_id DESC) AS rn
        FROM flow_reports) WHERE rn = 1
), env AS (
    SELECT report_id, request_date, segment, fetched_at,
           CAST(json_extract(body, '$.fields') AS VARCHAR[]) AS fields,
           CAST(json_extract(body, '$.data') AS VARCHAR[][]) AS data,
           TRY_CAST(json_extract(body, '$.total') AS BIGINT) AS total
    FROM chosen
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), ok AS (
    SELECT * FROM env
    WHERE coalesce(total, -1) <> 0 AND data IS NOT NULL
      AND list_contains(fields, '證券代號') AND list_contains(fields, '證券名稱')
      AND list_contains(fields, '外陸資買賣超股數(不含外資自營商)') AND list_contains(fields, '投信買賣超股數')
), exploded AS (
    SELECT report_id, request_date, segment, fetched_at, fields,
           unnest(data) AS r, generate_subscripts(data, 1) AS pos
    FROM ok
), typed AS (
    SELECT CAST(try_strptime(request_date, '%Y%m%d') AS DATE) AS trade_date,
           r[list_position(fields, '證券代號')] AS security_code,
           regexp_replace(r[list_position(fields, '證券名稱')], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS security_name,
           trim(replace(r[list_position(fields, '外陸資買賣超股數(不含外資自營商)')], ',', '')) AS f_txt,
           trim(replace(r[list_position(fields, '投信買賣超股數')], ',', '')) AS t_txt,
           segment, report_id, fetched_at, pos
    FROM exploded
)
SELECT trade_date, security_code, security_name,
       CASE WHEN regexp_full_match(f_txt, '[+-]?[0-9]+') THEN TRY_CAST(f_txt AS BIGINT) END AS foreign_net,
       CASE WHEN regexp_full_match(t_txt, '[+-]?[0-9]+') THEN TRY_CAST(t_txt AS BIGINT) END AS trust_net,
       segment, report_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_date, security_code
                                 ORDER BY fetched_at DESC, report_id DESC, pos DESC) AS rn
    FROM typed) WHERE rn = 1
