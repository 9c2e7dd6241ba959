WITH pc AS (
  SELECT ci.area, a.click_product_id AS product_id, ci.city_name, count(*) AS n
  FROM user_visit_action a JOIN city_info ci ON a.city_id = ci.city_id
  WHERE a.click_product_id IS NOT NULL AND a.click_product_id > -1
  GROUP BY 1, 2, 3),
r AS (
  SELECT *, sum(n) OVER (PARTITION BY area, product_id) AS total,
         row_number() OVER (PARTITION BY area, product_id ORDER BY n DESC, city_name) AS pos
  FROM pc),
lab AS (
  SELECT *,
    (n * 10000) // total + CASE WHEN 2 * ((n * 10000) % total) > total
         OR (2 * ((n * 10000) % total) = total AND ((n * 10000) // total) % 2 = 1)
         THEN 1 ELSE 0 END AS bp
  FROM r),
g AS (
  SELECT area, product_id, any_value(total) AS click_count,
         string_agg(city_name || ':' || CAST(bp // 100 AS VARCHAR) || '.'
                    || lpad(CAST(bp % 100 AS VARCHAR), 2, '0') || '%', ', ' ORDER BY pos)
           FILTER (WHERE pos <= 2) AS lead,
         any_value(total) - sum(n) FILTER (WHERE pos <= 2) AS rest
  FROM lab GROUP BY 1, 2),
o AS (
  SELECT *,
    (rest * 10000) // click_count + CASE WHEN 2 * ((rest * 10000) % click_count) > click_count
         OR (2 * ((rest * 10000) % click_count) = click_count
             AND ((rest * 10000) // click_count) % 2 = 1)
         THEN 1 ELSE 0 END AS bp
  FROM g)
SELECT area, product_id, CAST(click_count AS BIGINT) AS click_count,
       lead || ', 其他:' || CAST(bp // 100 AS VARCHAR) || '.'
            || lpad(CAST(bp % 100 AS VARCHAR), 2, '0') || '%' AS city_remark
FROM o
