WITH r AS (
  SELECT receiver_id, confirmed_at, seq,
         row_number() OVER (PARTITION BY receiver_id ORDER BY seq) AS k,
         count(*) OVER (PARTITION BY receiver_id) AS n
  FROM confirmations
), a AS (
  SELECT receiver_id, max(n) AS n, max(CASE WHEN k = 3 THEN confirmed_at END) AS third_at,
         arg_max(confirmed_at, seq) AS last_at
  FROM r GROUP BY 1
)
SELECT u.user_id,
       CASE WHEN coalesce(a.n, 0) >= 3 THEN a.third_at END AS verified_at,
       CASE WHEN coalesce(a.n, 0) >= 3 THEN a.last_at ELSE u.joined_at END AS updated_at,
       CAST(coalesce(a.n, 0) AS BIGINT) AS in_count
FROM users u LEFT JOIN a ON a.receiver_id = u.user_id
