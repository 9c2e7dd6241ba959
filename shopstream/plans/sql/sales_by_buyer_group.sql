WITH c AS (
  SELECT user_id, sku_id, user_gender,
         CAST(trunc(try_cast(trim(user_age) AS DECIMAL(38, 10))) AS INTEGER) AS user_age,
         user_level, coalesce(CAST(order_price AS DOUBLE), 0.0) AS order_price, sku_name,
         sku_tm_id, sku_category1_id, sku_category2_id, sku_category3_id, sku_category1_name,
         sku_category2_name, sku_category3_name, spu_id, sku_num,
         CAST(trunc(try_cast(trim(order_count) AS DECIMAL(38, 10))) AS BIGINT) AS order_count,
         CAST(order_amount AS DOUBLE) AS order_amount, dt,
         order_amount AS cents
  FROM sale_detail_raw),
d AS (SELECT * EXCLUDE (cents), min(cents) AS cents FROM c GROUP BY ALL),
g AS (
  SELECT dt, sku_category1_id,
         CASE WHEN lower(trim(user_gender)) IN ('male', 'm') THEN 'male'
              WHEN lower(trim(user_gender)) IN ('female', 'f') THEN 'female' ELSE 'unknown' END AS gender,
         CAST(floor(user_age / 10) * 10 AS INTEGER) AS age_from, count(DISTINCT user_id) AS buyers,
         CAST(sum(sku_num) AS BIGINT) AS units, CAST(sum(cents) AS DECIMAL(26, 2)) AS amount
  FROM d GROUP BY ALL)

SELECT *, CAST(amount AS DOUBLE) / nullif(CAST(sum(amount) OVER (PARTITION BY dt, sku_category1_id) AS DOUBLE), 0)
          AS amount_share
FROM g
