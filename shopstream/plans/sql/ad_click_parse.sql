SELECT arrival_seq, CAST(split_part(value, ',', 1) AS BIGINT) AS ts,
       split_part(value, ',', 2) AS area, split_part(value, ',', 3) AS city,
       split_part(value, ',', 4) AS user_id, split_part(value, ',', 5) AS ad_id
FROM ad_click_lines
WHERE len(string_split(value, ',')) >= 5
  AND regexp_full_match(split_part(value, ',', 1), '[+-]?[0-9]+')
  AND try_cast(split_part(value, ',', 1) AS BIGINT) IS NOT NULL
