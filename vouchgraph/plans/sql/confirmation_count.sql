WITH e AS (
  SELECT c.is_deleted,
         (g.user_id IS NOT NULL AND NOT g.is_hidden AND r.user_id IS NOT NULL AND NOT r.is_hidden) AS shown
  FROM confirmations c
  LEFT JOIN users g ON g.user_id = c.giver_id
  LEFT JOIN users r ON r.user_id = c.receiver_id
)
SELECT s.count_deleted, s.count_hidden,
       CAST((SELECT count(*) FROM e
             WHERE (s.count_deleted OR NOT e.is_deleted) AND (s.count_hidden OR e.shown)) AS BIGINT) AS n
FROM (VALUES (true, true), (true, false), (false, true), (false, false)) AS s(count_deleted, count_hidden)
