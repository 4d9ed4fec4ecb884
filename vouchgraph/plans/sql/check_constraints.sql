SELECT 'users_pk' AS rule, CAST(user_id AS VARCHAR) AS ref, CAST(count(*) AS VARCHAR) AS detail
FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'users_name', min(user_name), string_agg(CAST(user_id AS VARCHAR), ',' ORDER BY user_id)
FROM (SELECT DISTINCT user_id, user_name FROM users WHERE user_id IS NOT NULL AND user_name IS NOT NULL)
GROUP BY lower(strip_accents(rtrim(user_name, ' '))) HAVING count(DISTINCT user_id) > 1
UNION ALL
SELECT 'users_not_null', coalesce(CAST(user_id AS VARCHAR), ''), c
FROM users, (VALUES ('user_id'), ('user_name'), ('is_hidden'), ('is_banned')) t(c)
WHERE (c = 'user_id' AND user_id IS NULL) OR (c = 'user_name' AND user_name IS NULL)
   OR (c = 'is_hidden' AND is_hidden IS NULL) OR (c = 'is_banned' AND is_banned IS NULL)
UNION ALL
SELECT 'confirmations_pk', giver_id || ',' || receiver_id, CAST(count(*) AS VARCHAR)
FROM confirmations WHERE giver_id IS NOT NULL AND receiver_id IS NOT NULL
GROUP BY giver_id, receiver_id HAVING count(*) > 1
UNION ALL
SELECT 'confirmations_giver_fk', coalesce(CAST(giver_id AS VARCHAR), '') || ',' || coalesce(CAST(receiver_id AS VARCHAR), ''),
       CAST(giver_id AS VARCHAR)
FROM confirmations WHERE giver_id IS NOT NULL AND giver_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'confirmations_receiver_fk', coalesce(CAST(giver_id AS VARCHAR), '') || ',' || coalesce(CAST(receiver_id AS VARCHAR), ''),
       CAST(receiver_id AS VARCHAR)
FROM confirmations WHERE receiver_id IS NOT NULL AND receiver_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'confirmations_not_null', coalesce(CAST(giver_id AS VARCHAR), '') || ',' || coalesce(CAST(receiver_id AS VARCHAR), ''), c
FROM confirmations, (VALUES ('giver_id'), ('receiver_id'), ('confirmed_at'), ('is_deleted')) t(c)
WHERE (c = 'giver_id' AND giver_id IS NULL) OR (c = 'receiver_id' AND receiver_id IS NULL)
   OR (c = 'confirmed_at' AND confirmed_at IS NULL) OR (c = 'is_deleted' AND is_deleted IS NULL)
