SELECT user_id, user_name, comment, joined_at, verified_at, is_hidden, is_banned
FROM users WHERE user_id IN (SELECT giver_id FROM confirmation_events)
