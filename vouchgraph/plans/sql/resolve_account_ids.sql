SELECT n.name, a.account_id
FROM (SELECT DISTINCT user_name AS name FROM signup_events) n
LEFT JOIN accounts a ON a.account_name = n.name
