SELECT u.user_id, u.user_name, a.account_name,
       CASE WHEN a.account_id IS NULL THEN 'missing_account' ELSE 'renamed' END AS reason
FROM users u LEFT JOIN accounts a ON a.account_id = u.user_id
WHERE a.account_id IS NULL OR a.account_name IS DISTINCT FROM u.user_name
