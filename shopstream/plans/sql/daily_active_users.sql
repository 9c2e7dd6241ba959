WITH t AS (
  SELECT arrival_seq, value, try_cast(value AS JSON) AS j FROM launch_lines),
o AS (
  SELECT arrival_seq, value, j,
         json_type(j, '$.uid') AS ut, json_type(j, '$.ts') AS tt
  FROM t WHERE json_type(j) = 'OBJECT'),
p AS (
  SELECT arrival_seq,
         json_extract_string(j, '$.mid') AS mid,
         json_extract_string(j, '$.uid') AS uid,
         json_extract_string(j, '$.appId') AS app_id,
         json_extract_string(j, '$.area') AS area,
         json_extract_string(j, '$.os') AS os,
         json_extract_string(j, '$.channel') AS channel,
         coalesce(json_extract_string(j, '$.type'), json_extract_string(j, '$.logType')) AS log_type,
         json_extract_string(j, '$.version') AS version,
         try_cast(json_extract_string(j, '$.ts') AS BIGINT) AS ts
  FROM o
  WHERE ut IN ('VARCHAR', 'UBIGINT', 'BIGINT') AND json_extract_string(j, '$.uid') <> ''
    AND tt IN ('UBIGINT', 'BIGINT') AND try_cast(json_extract_string(j, '$.ts') AS BIGINT) IS NOT NULL),
lp AS (
  SELECT *, strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS log_date,
         strftime(make_timestamp(ts * 1000), '%H') AS log_hour,
         strftime(make_timestamp(ts * 1000), '%H:%M') AS log_hour_minute
  FROM p),
dau AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date, uid
                                 ORDER BY ts, mid NULLS LAST, arrival_seq) AS r FROM lp)
  WHERE r = 1)

SELECT * FROM dau
