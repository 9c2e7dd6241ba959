WITH p AS (
  SELECT arrival_seq, CAST(split_part(value, ',', 1) AS BIGINT) AS ts,
         split_part(value, ',', 2) AS area, split_part(value, ',', 3) AS city,
         split_part(value, ',', 4) AS user_id, split_part(value, ',', 5) AS ad_id
  FROM ad_click_lines
  WHERE len(string_split(value, ',')) >= 5
    AND regexp_full_match(split_part(value, ',', 1), '[+-]?[0-9]+')
    AND try_cast(split_part(value, ',', 1) AS BIGINT) IS NOT NULL),
b AS (
  SELECT *, CAST(floor(ts / 3000) AS BIGINT) AS batch,
         strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS day
  FROM p),
cb AS (SELECT user_id, day, ad_id, batch, count(*) AS n FROM b GROUP BY ALL),
run AS (SELECT *, sum(n) OVER (PARTITION BY user_id, day, ad_id ORDER BY batch
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
        FROM cb),
bans AS (SELECT user_id, min(batch) AS ban_batch FROM run WHERE running > 1000 GROUP BY 1),
g AS (SELECT b.*, bans.ban_batch,
             bans.ban_batch IS NULL OR b.batch <= bans.ban_batch AS accepted
      FROM b LEFT JOIN bans USING (user_id)),
acc AS (SELECT * FROM g WHERE accepted),
pay AS (
  SELECT row_number() OVER () AS payment, CAST(user_id AS VARCHAR) AS user_id,
         epoch_ms(CAST(action_time AS TIMESTAMP)) AS paid_at
  FROM user_visit_action
  WHERE coalesce(click_category_id, -1) = -1 AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL),
credited AS (
  SELECT payment, user_id, arg_max(ad_id, (ts, arrival_seq)) AS ad_id
  FROM pay JOIN acc USING (user_id) WHERE ts > paid_at - 86400000 AND ts <= paid_at
  GROUP BY ALL),
c AS (SELECT ad_id, count(*) AS payment_count, count(DISTINCT user_id) AS paying_users FROM credited GROUP BY 1),
shown AS (SELECT ad_id, count(*) AS click_count FROM acc GROUP BY 1)

SELECT ad_id, click_count, coalesce(payment_count, 0) AS payment_count, coalesce(paying_users, 0) AS paying_users,
       coalesce(payment_count, 0) / click_count AS rate
FROM shown LEFT JOIN c USING (ad_id)
