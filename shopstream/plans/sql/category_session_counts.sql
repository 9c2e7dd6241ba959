SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
FROM user_visit_action a
WHERE a.date BETWEEN '2025-11-05' AND '2025-11-12'
  AND a.user_id IN (SELECT user_id FROM user_info WHERE age BETWEEN 20 AND 50)
  AND click_category_id IS NOT NULL AND click_category_id <> -1
GROUP BY 1, 2
