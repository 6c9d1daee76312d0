-- The typed quotes table: one row per distinct (code, update time), the
-- fields of the earliest-received observation; unusable update times out.
WITH t AS (
    SELECT *, CASE WHEN regexp_full_match(trim(tlong), '[+-]?[0-9]{1,18}') THEN TRY_CAST(trim(tlong) AS BIGINT) END AS ms
    FROM quote_ticks
), first_seen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY c, ms ORDER BY received_at) AS rn
        FROM t WHERE ms IS NOT NULL) WHERE rn = 1
), cleaned AS (
    SELECT *, trim(replace(z, ',', '')) AS zt, trim(replace(tv, ',', '')) AS tvt, trim(replace(v, ',', '')) AS vt,
           trim(replace(o, ',', '')) AS ot, trim(replace(h, ',', '')) AS ht, trim(replace(l, ',', '')) AS lt,
           trim(replace(y, ',', '')) AS yt
    FROM first_seen
)
SELECT lower(trim(ex)) AS market, c AS security_code,
       regexp_replace(n, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS security_name,
       CASE WHEN regexp_full_match(zt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(zt AS DOUBLE) END AS last_price,
       CASE WHEN regexp_full_match(tvt, '[+-]?[0-9]+') THEN TRY_CAST(tvt AS BIGINT) END AS trade_volume,
       CASE WHEN regexp_full_match(vt, '[+-]?[0-9]+') THEN TRY_CAST(vt AS BIGINT) END AS total_volume,
       CASE WHEN regexp_full_match(ot, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(ot AS DOUBLE) END AS open_price,
       CASE WHEN regexp_full_match(ht, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(ht AS DOUBLE) END AS high_price,
       CASE WHEN regexp_full_match(lt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(lt AS DOUBLE) END AS low_price,
       CASE WHEN regexp_full_match(yt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(yt AS DOUBLE) END AS prev_close,
       make_timestamp(ms * 1000) + INTERVAL 8 HOUR AS quote_time
FROM cleaned
