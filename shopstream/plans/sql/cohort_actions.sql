SELECT a.*
FROM user_visit_action a
WHERE a.date BETWEEN '2025-11-05' AND '2025-11-12'
  AND a.user_id IN (SELECT user_id FROM user_info WHERE age BETWEEN 20 AND 50)
