WITH e AS (
  SELECT c.giver_id, EXISTS (SELECT 1 FROM confirmations b
                             WHERE b.giver_id = c.receiver_id AND b.receiver_id = c.giver_id) AS mutual
  FROM confirmations c
), g AS (SELECT giver_id, count(*) AS given, count(*) FILTER (WHERE mutual) AS mutual FROM e GROUP BY 1)
SELECT u.user_id, CAST(coalesce(g.given, 0) AS BIGINT) AS given, CAST(coalesce(g.mutual, 0) AS BIGINT) AS mutual,
       CASE WHEN coalesce(g.given, 0) = 0 THEN NULL ELSE g.mutual::DOUBLE / g.given END AS ratio
FROM users u LEFT JOIN g ON g.giver_id = u.user_id
