WITH r AS (
  SELECT title, logged_at, regexp_extract(params, '5::newuser";s:[0-9]+:"(.*?)";', 1) AS new_name
  FROM rename_log
  WHERE namespace = 2 AND log_type = 'renameuser' AND log_action = 'renameuser'
    AND regexp_matches(params, '5::newuser";s:[0-9]+:"(.*?)";')
), m AS (
  SELECT u.user_id, r.title,
         row_number() OVER (PARTITION BY u.user_id ORDER BY r.logged_at DESC, r.title DESC) AS k
  FROM users u JOIN r ON r.new_name = u.user_name AND r.logged_at >= strftime(u.joined_at, '%Y%m%d%H%M%S')
  WHERE u.joined_at IS NOT NULL
)
SELECT u.user_id, u.user_name, u.comment, u.joined_at, u.verified_at, u.is_hidden, u.is_banned,
       EXISTS (SELECT 1 FROM accounts a JOIN blocks b ON b.account_id = a.account_id
               WHERE a.account_name = u.user_name) AS is_blocked,
       (SELECT title FROM m WHERE m.user_id = u.user_id AND k = 1) AS former_name,
       CAST((SELECT count(*) FROM confirmations c JOIN users x ON x.user_id = c.receiver_id
             WHERE c.giver_id = u.user_id AND NOT x.is_hidden) AS BIGINT) AS given_count,
       CAST((SELECT count(*) FROM confirmations c JOIN users x ON x.user_id = c.giver_id
             WHERE c.receiver_id = u.user_id AND NOT x.is_hidden) AS BIGINT) AS received_count
FROM users u
