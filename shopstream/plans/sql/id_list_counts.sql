WITH l AS (
  SELECT 'order_category_ids' AS list_name, order_category_ids AS v FROM user_visit_action
  UNION ALL SELECT 'order_product_ids', order_product_ids FROM user_visit_action
  UNION ALL SELECT 'pay_category_ids', pay_category_ids FROM user_visit_action
  UNION ALL SELECT 'pay_product_ids', pay_product_ids FROM user_visit_action),
p AS (SELECT list_name, unnest(string_split(v, ',')) AS id FROM l WHERE v IS NOT NULL)
SELECT list_name, id, count(*) AS occurrences FROM p WHERE id <> '' GROUP BY 1, 2
