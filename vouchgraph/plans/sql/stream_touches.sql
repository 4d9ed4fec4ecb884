SELECT u.user_id, CASE WHEN t.user_id IS NULL THEN u.updated_at ELSE t.touched_at END AS updated_at
FROM users u
LEFT JOIN (SELECT user_id, arg_max(touched_at, seq) AS touched_at FROM user_touches GROUP BY 1) t
  ON t.user_id = u.user_id
