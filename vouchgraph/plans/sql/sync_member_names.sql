WITH o AS (
  SELECT u.user_id, u.user_name AS old_name, a.account_name AS new_name,
         lower(strip_accents(rtrim(a.account_name, ' '))) AS k
  FROM users u JOIN accounts a ON a.account_id = u.user_id WHERE a.account_name <> u.user_name
),
claims AS (
  SELECT user_id, lower(strip_accents(rtrim(user_name, ' '))) AS k FROM users UNION SELECT user_id, k FROM o
)
SELECT user_id, old_name, new_name,
       CASE WHEN EXISTS (SELECT 1 FROM claims c WHERE c.k = o.k AND c.user_id <> o.user_id)
            THEN 'conflict' ELSE 'renamed' END AS status
FROM o
