SELECT u.user_id, u.user_name,
       EXISTS (SELECT 1 FROM accounts a JOIN blocks b ON b.account_id = a.account_id
               WHERE a.account_name = u.user_name) AS is_blocked
FROM users u
