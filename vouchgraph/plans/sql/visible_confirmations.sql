SELECT c.giver_id, c.receiver_id, c.confirmed_at, c.comment, c.is_deleted, c.seq
FROM confirmations c
JOIN users g ON g.user_id = c.giver_id AND NOT g.is_hidden
JOIN users r ON r.user_id = c.receiver_id AND NOT r.is_hidden
WHERE NOT c.is_deleted
