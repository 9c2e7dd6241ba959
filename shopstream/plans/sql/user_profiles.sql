WITH u AS (SELECT DISTINCT user_id, CAST(user_id AS VARCHAR) AS uid FROM user_info),
k AS (
  SELECT *, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                 WHEN order_category_ids IS NOT NULL THEN 'order'
                 WHEN pay_category_ids IS NOT NULL THEN 'pay' ELSE 'none' END AS kind
  FROM user_visit_action),
a AS (SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) FILTER (kind = 'click') AS clicks,
             count(*) FILTER (kind = 'pay') AS payments, max(date) AS seen FROM k GROUP BY ALL),
c AS (SELECT user_id, click_category_id AS top_category FROM k WHERE kind = 'click' GROUP BY user_id, click_category_id
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) = 1),
l AS (SELECT uid, count(*) AS launch_days, max(log_date) AS seen FROM {{daily_active_users}} GROUP BY ALL),
p AS (SELECT user_id AS uid, count(*) AS ad_clicks, strftime(make_timestamp(max(ts) * 1000), '%Y-%m-%d') AS seen
      FROM {{ad_click_parse}} GROUP BY ALL),
b AS (SELECT user_id AS uid, true AS banned FROM {{ad_blacklist}}),
s AS (SELECT user_id AS uid, sum(CAST(order_amount AS DECIMAL(26, 2))) AS amount
      FROM (SELECT DISTINCT * FROM {{sale_detail_conform}}) GROUP BY ALL)

SELECT u.user_id, coalesce(sessions, 0) AS sessions, coalesce(clicks, 0) AS clicks, coalesce(payments, 0) AS payments,
       top_category, coalesce(launch_days, 0) AS launch_days, coalesce(ad_clicks, 0) AS ad_clicks,
       coalesce(banned, false) AS banned, coalesce(amount, 0) AS amount, greatest(a.seen, l.seen, p.seen) AS last_seen
FROM u LEFT JOIN a USING (user_id) LEFT JOIN c USING (user_id) LEFT JOIN l USING (uid) LEFT JOIN p USING (uid)
LEFT JOIN b USING (uid) LEFT JOIN s USING (uid)
