SELECT 'user_visit_action' AS table_name, count(*) AS row_count FROM user_visit_action
UNION ALL SELECT 'user_info', count(*) FROM user_info
UNION ALL SELECT 'product_info', count(*) FROM product_info
UNION ALL SELECT 'city_info', count(*) FROM city_info
UNION ALL SELECT 'ad_click_lines', count(*) FROM ad_click_lines
UNION ALL SELECT 'app_log_raw', count(*) FROM app_log_raw
UNION ALL SELECT 'launch_lines', count(*) FROM launch_lines
UNION ALL SELECT 'sale_detail_raw', count(*) FROM sale_detail_raw
