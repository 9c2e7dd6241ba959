WITH c AS (
  SELECT * FROM user_visit_action a
  WHERE a.date BETWEEN '2025-11-05' AND '2025-11-12'
    AND a.user_id IN (SELECT user_id FROM user_info WHERE age BETWEEN 20 AND 50)),
k AS (
  SELECT *, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                 WHEN order_category_ids IS NOT NULL THEN 'order'
                 WHEN pay_category_ids IS NOT NULL THEN 'pay' ELSE 'none' END AS kind
  FROM c),
e AS (
  SELECT kind, CAST(click_category_id AS VARCHAR) AS category_id FROM k WHERE kind = 'click'
  UNION ALL
  SELECT kind, unnest(list_filter(string_split(order_category_ids, ','), lambda x: x <> ''))
  FROM k WHERE kind = 'order'
  UNION ALL
  SELECT kind, unnest(list_filter(string_split(pay_category_ids, ','), lambda x: x <> ''))
  FROM k WHERE kind = 'pay'),
cnt AS (
  SELECT category_id,
         count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count,
         count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM e GROUP BY category_id),
top AS (
  SELECT category_id FROM (
    SELECT *, row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC,
                                 category_id) AS r FROM cnt) WHERE r <= 10),
sc AS (
  SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
  FROM c WHERE click_category_id IS NOT NULL AND click_category_id <> -1 GROUP BY 1, 2)
SELECT md5('2025-11-05|2025-11-12|20|50') AS task_id, category_id, session_id, click_count,
       rank_no
FROM (SELECT sc.*, CAST(row_number() OVER (PARTITION BY sc.category_id
                                           ORDER BY click_count DESC, session_id) AS INTEGER)
                   AS rank_no
      FROM sc WHERE sc.category_id IN (SELECT category_id FROM top))
WHERE rank_no <= 10
