WITH r AS (
  SELECT title, logged_at, regexp_extract(params, '5::newuser";s:[0-9]+:"(.*?)";', 1) AS new_name
  FROM rename_log
  WHERE namespace = 2 AND log_type = 'renameuser' AND log_action = 'renameuser'
    AND regexp_matches(params, '5::newuser";s:[0-9]+:"(.*?)";')
), m AS (
  SELECT u.user_id, u.user_name, r.title, r.logged_at,
         row_number() OVER (PARTITION BY u.user_id ORDER BY r.logged_at DESC, r.title DESC) AS k
  FROM users u JOIN r ON r.new_name = u.user_name AND r.logged_at >= strftime(u.joined_at, '%Y%m%d%H%M%S')
  WHERE u.joined_at IS NOT NULL
)
SELECT user_id, user_name, title AS former_name, logged_at AS renamed_at FROM m WHERE k = 1
