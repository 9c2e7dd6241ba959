SELECT CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
            WHEN order_category_ids IS NOT NULL THEN 'order'
            WHEN pay_category_ids IS NOT NULL THEN 'pay' ELSE 'none' END AS kind,
       count(*) AS actions
FROM user_visit_action GROUP BY 1
