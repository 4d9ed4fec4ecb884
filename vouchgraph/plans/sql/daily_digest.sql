SELECT r.user_name AS receiver_name, g.user_name AS giver_name, c.confirmed_at
FROM confirmations c
JOIN users g ON g.user_id = c.giver_id AND NOT g.is_hidden
JOIN users r ON r.user_id = c.receiver_id AND NOT r.is_hidden
WHERE NOT c.is_deleted
  AND c.confirmed_at > TIMESTAMP '2026-12-31 00:00:00'
  AND c.confirmed_at < TIMESTAMP '2027-01-01 00:00:00'
