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

SELECT arrival_seq, received_at, body FROM app_log_raw WHERE arrival_seq NOT IN (SELECT arrival_seq FROM o)
