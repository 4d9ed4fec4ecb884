WITH RECURSIVE e AS (
  SELECT DISTINCT c.giver_id, c.receiver_id FROM confirmations c
  WHERE NOT c.is_deleted AND c.giver_id <> c.receiver_id
    AND c.giver_id IN (SELECT user_id FROM users) AND c.receiver_id IN (SELECT user_id FROM users)
),
indeg AS (
  SELECT u.user_id, (SELECT count(*) FROM confirmations c WHERE c.receiver_id = u.user_id AND NOT c.is_deleted) AS d
  FROM users u
),
seed AS (SELECT user_id FROM indeg ORDER BY d DESC, user_id LIMIT 1),
bfs(user_id, hops) USING KEY (user_id) AS (
  SELECT user_id, 0 FROM seed
  UNION
  SELECT e.giver_id, min(b.hops) + 1 FROM bfs b JOIN e ON e.receiver_id = b.user_id
  WHERE e.giver_id NOT IN (SELECT user_id FROM recurring.bfs) GROUP BY e.giver_id
)
SELECT user_id, CAST(hops AS INTEGER) AS hops FROM bfs
