WITH a AS (
  SELECT session_id, action_time,
         nullif(trim(regexp_replace(lower(search_keyword), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')), '') AS term,
         CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN order_category_ids IS NOT NULL THEN 'order'
              WHEN pay_category_ids IS NOT NULL THEN 'pay' ELSE 'none' END AS kind
  FROM user_visit_action),
s AS (SELECT DISTINCT session_id, action_time, term FROM a WHERE term IS NOT NULL),
times AS (
  SELECT session_id, action_time, lead(action_time) OVER (PARTITION BY session_id ORDER BY action_time) AS until
  FROM (SELECT DISTINCT session_id, action_time FROM s)),
led AS (
  SELECT t.session_id, t.action_time, bool_or(kind = 'click') AS click, bool_or(kind = 'order') AS ordered,
         bool_or(kind = 'pay') AS pay
  FROM times t JOIN a ON a.session_id IS NOT DISTINCT FROM t.session_id AND a.action_time >= t.action_time
                     AND (t.until IS NULL OR a.action_time < t.until)
  GROUP BY ALL)

SELECT term, count(*) AS searches, count(*) FILTER (click) AS click_searches,
       count(*) FILTER (ordered) AS order_searches, count(*) FILTER (pay) AS pay_searches,
       count(*) FILTER (click) / count(*) AS click_rate
FROM s LEFT JOIN led ON s.session_id IS NOT DISTINCT FROM led.session_id AND s.action_time = led.action_time
GROUP BY term
