WITH k AS (
  SELECT *, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                 WHEN order_category_ids IS NOT NULL THEN 'order'
                 WHEN pay_category_ids IS NOT NULL THEN 'pay' ELSE 'none' END AS kind
  FROM user_visit_action),
e AS (
  SELECT session_id, action_time, kind, CAST(click_category_id AS VARCHAR) AS category_id FROM k WHERE kind = 'click'
  UNION ALL
  SELECT session_id, action_time, kind, unnest(list_filter(string_split(order_category_ids, ','), lambda x: x <> ''))
  FROM k WHERE kind = 'order'
  UNION ALL
  SELECT session_id, action_time, kind, unnest(list_filter(string_split(pay_category_ids, ','), lambda x: x <> ''))
  FROM k WHERE kind = 'pay'),
c AS (SELECT session_id, category_id, min(action_time) AS clicked FROM e WHERE kind = 'click' GROUP BY ALL),
o AS (SELECT session_id, category_id, min(action_time) AS ordered FROM e JOIN c USING (session_id, category_id)
      WHERE kind = 'order' AND action_time >= clicked GROUP BY ALL),
p AS (SELECT DISTINCT session_id, category_id, true AS paid FROM e JOIN o USING (session_id, category_id)
      WHERE kind = 'pay' AND action_time >= ordered)

SELECT category_id, count(*) AS click_sessions, count(ordered) AS order_sessions, count(paid) AS pay_sessions,
       count(ordered) / count(*) AS order_rate,
       CASE WHEN count(ordered) > 0 THEN count(paid) / count(ordered) END AS pay_rate
FROM c LEFT JOIN o USING (session_id, category_id) LEFT JOIN p USING (session_id, category_id)
GROUP BY category_id
