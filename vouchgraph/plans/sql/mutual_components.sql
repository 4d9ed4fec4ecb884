WITH RECURSIVE nodes AS (SELECT user_id FROM users WHERE NOT is_hidden),
pairs AS (
  SELECT a.giver_id AS u, a.receiver_id AS v
  FROM confirmations a
  JOIN confirmations b ON b.giver_id = a.receiver_id AND b.receiver_id = a.giver_id
  WHERE a.giver_id <> a.receiver_id AND NOT a.is_deleted AND NOT b.is_deleted
    AND a.giver_id IN (SELECT user_id FROM nodes) AND a.receiver_id IN (SELECT user_id FROM nodes)
),
walk(start, node) AS (
  SELECT user_id, user_id FROM nodes
  UNION
  SELECT w.start, p.v FROM walk w JOIN pairs p ON p.u = w.node
),
comp AS (SELECT start AS user_id, min(node) AS component_id FROM walk GROUP BY start)
SELECT user_id, component_id, CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size
FROM comp
