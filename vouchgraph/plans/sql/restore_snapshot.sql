WITH u AS (
  SELECT user_id, user_id > min(user_id) OVER (PARTITION BY lower(strip_accents(rtrim(user_name, ' ')))) AS aside
  FROM users_later
),
c AS (
  SELECT giver_id NOT IN (SELECT user_id FROM u WHERE NOT aside)
      OR receiver_id NOT IN (SELECT user_id FROM u WHERE NOT aside) AS aside
  FROM confirmations_later
)
SELECT 'users' AS table_name, count(*) FILTER (NOT aside) AS restored, count(*) FILTER (aside) AS set_aside FROM u
UNION ALL
SELECT 'confirmations', count(*) FILTER (NOT aside), count(*) FILTER (aside) FROM c
