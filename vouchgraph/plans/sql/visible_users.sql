SELECT user_id, user_name, comment, joined_at, verified_at, updated_at, is_hidden, is_banned
FROM users WHERE NOT is_hidden AND NOT is_banned
