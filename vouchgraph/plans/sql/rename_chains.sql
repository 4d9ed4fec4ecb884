WITH RECURSIVE r AS (
  SELECT title, logged_at, regexp_extract(params, '5::newuser";s:[0-9]+:"(.*?)";', 1) AS new_name
  FROM rename_log
  WHERE namespace = 2 AND log_type = 'renameuser' AND log_action = 'renameuser'
    AND regexp_matches(params, '5::newuser";s:[0-9]+:"(.*?)";')
), chain(user_id, joined_c, step, current_name, seen, former_name, renamed_at, stop) AS (
  SELECT user_id, strftime(joined_at, '%Y%m%d%H%M%S'), 0, user_name, [user_name],
         CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), false
  FROM users WHERE joined_at IS NOT NULL
  UNION ALL
  SELECT c.user_id, c.joined_c, c.step + 1, replace(b.title, '_', ' '),
         list_append(c.seen, replace(b.title, '_', ' ')), b.title, b.logged_at,
         list_contains(c.seen, replace(b.title, '_', ' '))
  FROM chain c
  JOIN LATERAL (
    SELECT title, logged_at FROM r
    WHERE r.new_name = c.current_name AND r.logged_at >= c.joined_c
    ORDER BY logged_at DESC, title DESC LIMIT 1
  ) b ON true
  WHERE NOT c.stop
)
SELECT user_id, step, former_name, renamed_at FROM chain WHERE step > 0
