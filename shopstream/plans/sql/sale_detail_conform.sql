WITH c AS (
  SELECT user_id, sku_id, user_gender,
         CAST(trunc(try_cast(trim(user_age) AS DECIMAL(38, 10))) AS INTEGER) AS user_age,
         user_level, coalesce(CAST(order_price AS DOUBLE), 0.0) AS order_price, sku_name,
         sku_tm_id, sku_category1_id, sku_category2_id, sku_category3_id, sku_category1_name,
         sku_category2_name, sku_category3_name, spu_id, sku_num,
         CAST(trunc(try_cast(trim(order_count) AS DECIMAL(38, 10))) AS BIGINT) AS order_count,
         CAST(order_amount AS DOUBLE) AS order_amount, dt
  FROM sale_detail_raw)

SELECT * FROM c
