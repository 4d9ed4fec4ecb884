SELECT
  CAST((SELECT count(*) FROM users) AS BIGINT) AS users,
  CAST((SELECT count(*) FROM users WHERE is_hidden) AS BIGINT) AS hidden,
  CAST((SELECT count(*) FROM users WHERE is_banned) AS BIGINT) AS banned,
  CAST((SELECT count(*) FROM users WHERE NOT is_hidden AND NOT is_banned) AS BIGINT) AS plain,
  CAST((SELECT count(*) FROM users WHERE verified_at IS NOT NULL) AS BIGINT) AS verified,
  CAST((SELECT count(*) FROM users u WHERE NOT EXISTS (SELECT 1 FROM confirmations c WHERE c.receiver_id = u.user_id)) AS BIGINT) AS isolated,
  CAST((SELECT count(*) FROM confirmations) AS BIGINT) AS edges,
  CAST((SELECT count(*) FROM confirmations WHERE is_deleted) AS BIGINT) AS deleted,
  CAST((SELECT count(*) FROM confirmations WHERE giver_id = receiver_id) AS BIGINT) AS self_loops,
  CAST((SELECT count(*) FROM confirmations c WHERE EXISTS (SELECT 1 FROM confirmations b
        WHERE b.giver_id = c.receiver_id AND b.receiver_id = c.giver_id)) AS BIGINT) AS reciprocated,
  CAST((SELECT count(*) FROM confirmations c
        WHERE c.giver_id NOT IN (SELECT user_id FROM users) OR c.receiver_id NOT IN (SELECT user_id FROM users)) AS BIGINT) AS dangling
