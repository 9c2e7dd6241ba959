WITH t AS (
  SELECT arrival_seq, received_at, body, try_cast(body AS JSON) AS j FROM app_log_raw),
o AS (
  SELECT arrival_seq, received_at, j, epoch_ms(date_trunc('millisecond', received_at)) AS ts
  FROM t WHERE json_type(j) = 'OBJECT'),
r AS (
  SELECT arrival_seq,
         CASE WHEN json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'event'
              THEN 'event' ELSE 'startup' END AS topic,
         strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS log_date, ts, j
  FROM o)

SELECT arrival_seq,
  CASE WHEN json_type(j, '$.mid') = 'VARCHAR' THEN json_extract_string(j, '$.mid') END AS mid,
  CASE WHEN json_type(j, '$.uid') = 'VARCHAR' THEN json_extract_string(j, '$.uid') END AS uid,
  CASE WHEN json_type(j, '$.os') = 'VARCHAR' THEN json_extract_string(j, '$.os') END AS os,
  CASE WHEN json_type(j, '$.appId') = 'VARCHAR' THEN json_extract_string(j, '$.appId') END AS app_id,
  CASE WHEN json_type(j, '$.area') = 'VARCHAR' THEN json_extract_string(j, '$.area') END AS area,
  CASE WHEN json_type(j, '$.eventId') = 'VARCHAR' THEN json_extract_string(j, '$.eventId') END AS event_id,
  CASE WHEN json_type(j, '$.pageId') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(j, '$.pageId') AS INTEGER) END AS page_id,
  CASE WHEN json_type(j, '$.nextPageId') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(j, '$.nextPageId') AS INTEGER) END AS next_page_id,
  CASE WHEN json_type(j, '$.itemId') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(j, '$.itemId') AS INTEGER) END AS item_id,
  ts
FROM r WHERE topic = 'event'
