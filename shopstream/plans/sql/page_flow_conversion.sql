WITH s AS (
  SELECT session_id, page_id,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS nxt
  FROM user_visit_action WHERE page_id IS NOT NULL),
pairs AS (SELECT * FROM (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)) t(a, b)),
mv AS (SELECT page_id AS a, nxt AS b, count(*) AS moves FROM s GROUP BY 1, 2),
vi AS (SELECT page_id AS a, count(*) AS visits FROM s GROUP BY 1)
SELECT CAST(p.a AS BIGINT) AS from_page, CAST(p.b AS BIGINT) AS to_page,
       coalesce(mv.moves, 0) AS moves, coalesce(vi.visits, 0) AS visits,
       CASE WHEN coalesce(vi.visits, 0) > 0 THEN coalesce(mv.moves, 0) / vi.visits END AS rate
FROM pairs p LEFT JOIN mv ON mv.a = p.a AND mv.b = p.b LEFT JOIN vi ON vi.a = p.a
