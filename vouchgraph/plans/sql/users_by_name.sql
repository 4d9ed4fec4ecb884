SELECT q.query, u.user_id, u.user_name, u.joined_at, u.verified_at, u.is_hidden, u.is_banned
FROM (SELECT DISTINCT user_name AS query FROM signup_events WHERE length(user_name) > 0) q
JOIN users u ON lower(strip_accents(rtrim(q.query, ' '))) = lower(strip_accents(rtrim(u.user_name, ' ')))
