SELECT u.user_id, u.user_name, a.account_id, a.account_name
FROM users u JOIN accounts a
  ON lower(strip_accents(rtrim(a.account_name, ' '))) = lower(strip_accents(rtrim(u.user_name, ' ')))
 AND a.account_id <> u.user_id
