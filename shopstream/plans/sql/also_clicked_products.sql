WITH c AS (
  SELECT DISTINCT session_id, click_product_id AS product_id FROM user_visit_action WHERE click_product_id > -1),
n AS (SELECT product_id, count(*) AS sessions FROM c GROUP BY 1),
s AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_sessions
  FROM c a JOIN c b ON a.session_id = b.session_id AND a.product_id <> b.product_id GROUP BY ALL),
j AS (
  SELECT s.*, shared_sessions / (n.sessions + m.sessions - shared_sessions) AS similarity
  FROM s JOIN n ON n.product_id = s.product_id JOIN n m ON m.product_id = other_product_id)

SELECT *, CAST(row_number() OVER (PARTITION BY product_id
                                  ORDER BY similarity DESC, shared_sessions DESC, other_product_id) AS INTEGER) AS rank_no
FROM j QUALIFY rank_no <= 10
