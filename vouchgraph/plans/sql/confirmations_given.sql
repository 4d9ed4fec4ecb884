SELECT c.giver_id, c.receiver_id, r.user_name AS receiver_name, r.is_hidden AS receiver_hidden,
       c.confirmed_at, c.comment, c.is_deleted,
       EXISTS (SELECT 1 FROM confirmations b WHERE b.giver_id = c.receiver_id AND b.receiver_id = c.giver_id) AS reciprocated
FROM confirmations c
JOIN users g ON g.user_id = c.giver_id
JOIN users r ON r.user_id = c.receiver_id AND NOT r.is_hidden
