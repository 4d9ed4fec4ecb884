WITH r AS (
  SELECT receiver_id, confirmed_at, row_number() OVER (PARTITION BY receiver_id ORDER BY seq) AS k,
         count(*) OVER (PARTITION BY receiver_id) AS n
  FROM confirmations
), a AS (SELECT receiver_id, max(n) AS n, max(CASE WHEN k = 3 THEN confirmed_at END) AS third_at FROM r GROUP BY 1),
d AS (
  SELECT u.user_id, u.verified_at AS stored_verified_at,
         CASE WHEN coalesce(a.n, 0) >= 3 THEN a.third_at END AS replay_verified_at,
         CAST(coalesce(a.n, 0) AS BIGINT) AS in_count
  FROM users u LEFT JOIN a ON a.receiver_id = u.user_id
)
SELECT user_id, stored_verified_at, replay_verified_at, in_count,
       CASE WHEN stored_verified_at IS NULL THEN 'missing'
            WHEN replay_verified_at IS NULL THEN 'unexpected' ELSE 'different' END AS kind
FROM d WHERE stored_verified_at IS DISTINCT FROM replay_verified_at
