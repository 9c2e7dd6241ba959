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
bc AS (SELECT day, area, city, ad_id, count(*) AS click_count FROM acc GROUP BY ALL),
ba AS (SELECT day, area, ad_id, CAST(sum(click_count) AS BIGINT) AS click_count
       FROM bc GROUP BY ALL),
ta AS (SELECT * FROM (
         SELECT day, area,
                CAST(row_number() OVER (PARTITION BY day, area
                                        ORDER BY click_count DESC, ad_id) AS INTEGER) AS rank_no,
                ad_id, click_count FROM ba) WHERE rank_no <= 3)

SELECT arrival_seq, ts, area, city, user_id, ad_id, batch FROM acc
