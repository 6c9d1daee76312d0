-- Net figures that differ between successive fetches of a day's segment:
-- fetches with rows are put in order and each is compared with the one before.
WITH env AS (
    SELECT report_id, request_date, segment, fetched_at,
           CAST(json_extract(body, '$.fields') AS VARCHAR[]) AS fields,
           CAST(json_extract(body, '$.data') AS VARCHAR[][]) AS data,
           TRY_CAST(json_extract(body, '$.total') AS BIGINT) AS total
    FROM flow_reports
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), exploded AS (
    SELECT *, unnest(data) AS r, generate_subscripts(data, 1) AS pos FROM env
    WHERE coalesce(total, -1) <> 0 AND data IS NOT NULL
      AND list_contains(fields, '證券代號') AND list_contains(fields, '證券名稱')
      AND list_contains(fields, '外陸資買賣超股數(不含外資自營商)') AND list_contains(fields, '投信買賣超股數')
), texts AS (
    SELECT report_id, request_date, segment, fetched_at, pos, r[list_position(fields, '證券代號')] AS code,
           trim(replace(r[list_position(fields, '外陸資買賣超股數(不含外資自營商)')], ',', '')) AS f_txt,
           trim(replace(r[list_position(fields, '投信買賣超股數')], ',', '')) AS t_txt
    FROM exploded
), figures AS (
    SELECT report_id, code,
           CASE WHEN regexp_full_match(f_txt, '[+-]?[0-9]+') THEN TRY_CAST(f_txt AS BIGINT) END AS f,
           CASE WHEN regexp_full_match(t_txt, '[+-]?[0-9]+') THEN TRY_CAST(t_txt AS BIGINT) END AS t
    FROM (SELECT *, row_number() OVER (PARTITION BY report_id, code ORDER BY pos DESC) AS rn FROM texts) WHERE rn = 1
), steps AS (
    SELECT *, lag(report_id) OVER (PARTITION BY request_date, segment ORDER BY fetched_at, report_id) AS prev
    FROM (SELECT DISTINCT report_id, request_date, segment, fetched_at FROM texts)
), later AS (SELECT s.report_id, f.code, f.f, f.t FROM steps s JOIN figures f USING (report_id) WHERE prev IS NOT NULL),
earlier AS (SELECT s.report_id, f.code, f.f, f.t FROM steps s JOIN figures f ON f.report_id = s.prev),
both_sides AS (
    SELECT report_id, code, n.code IS NOT NULL AS is_new, o.code IS NOT NULL AS is_old,
           o.f AS old_f, n.f AS new_f, o.t AS old_t, n.t AS new_t
    FROM later n FULL JOIN earlier o USING (report_id, code)
)
SELECT report_id, code AS security_code, s.prev AS prev_report_id,
       CAST(try_strptime(s.request_date, '%Y%m%d') AS DATE) AS trade_date, s.segment,
       CASE WHEN NOT is_old THEN 'added' WHEN NOT is_new THEN 'removed' ELSE 'revised' END AS change,
       old_f AS old_foreign_net, new_f AS new_foreign_net, old_t AS old_trust_net, new_t AS new_trust_net
FROM both_sides JOIN steps s USING (report_id)
WHERE NOT (is_old AND is_new AND old_f IS NOT DISTINCT FROM new_f AND old_t IS NOT DISTINCT FROM new_t)
