WITH f AS (
  SELECT g.user_name AS giver_name, r.user_name AS receiver_name, c.comment, c.is_deleted, c.confirmed_at,
         row_number() OVER (ORDER BY c.confirmed_at DESC, c.giver_id, c.receiver_id) AS position
  FROM confirmations c
  JOIN users g ON g.user_id = c.giver_id AND NOT g.is_hidden
  JOIN users r ON r.user_id = c.receiver_id AND NOT r.is_hidden
  WHERE NOT c.is_deleted
)
SELECT CAST(position AS BIGINT) AS position, CAST((position - 1) // 50 + 1 AS BIGINT) AS page,
       giver_name, receiver_name, comment, is_deleted, confirmed_at
FROM f
