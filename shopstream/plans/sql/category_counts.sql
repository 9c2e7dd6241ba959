WITH k AS (
  SELECT *, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                 WHEN order_category_ids IS NOT NULL THEN 'order'
                 WHEN pay_category_ids IS NOT NULL THEN 'pay' ELSE 'none' END AS kind
  FROM user_visit_action),
e AS (
  SELECT kind, CAST(click_category_id AS VARCHAR) AS category_id FROM k WHERE kind = 'click'
  UNION ALL
  SELECT kind, unnest(list_filter(string_split(order_category_ids, ','), lambda x: x <> ''))
  FROM k WHERE kind = 'order'
  UNION ALL
  SELECT kind, unnest(list_filter(string_split(pay_category_ids, ','), lambda x: x <> ''))
  FROM k WHERE kind = 'pay')
SELECT category_id,
       count(*) FILTER (WHERE kind = 'click') AS click_count,
       count(*) FILTER (WHERE kind = 'order') AS order_count,
       count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM e GROUP BY category_id
