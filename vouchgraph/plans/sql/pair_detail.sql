WITH p AS (
  SELECT DISTINCT least(c.giver_id, c.receiver_id) AS user_a, greatest(c.giver_id, c.receiver_id) AS user_b
  FROM confirmations c
  JOIN users g ON g.user_id = c.giver_id
  JOIN users r ON r.user_id = c.receiver_id
  WHERE c.giver_id <> c.receiver_id
)
SELECT p.user_a, p.user_b, ua.user_name AS name_a, ub.user_name AS name_b,
       ab.giver_id IS NOT NULL AS a_to_b_exists, ab.confirmed_at AS a_to_b_at, ab.comment AS a_to_b_comment,
       ba.giver_id IS NOT NULL AS b_to_a_exists, ba.confirmed_at AS b_to_a_at, ba.comment AS b_to_a_comment
FROM p
JOIN users ua ON ua.user_id = p.user_a
JOIN users ub ON ub.user_id = p.user_b
LEFT JOIN confirmations ab ON ab.giver_id = p.user_a AND ab.receiver_id = p.user_b
LEFT JOIN confirmations ba ON ba.giver_id = p.user_b AND ba.receiver_id = p.user_a
