SELECT c.giver_id, c.receiver_id, g.user_name AS giver_name, g.is_hidden AS giver_hidden,
       c.confirmed_at, c.comment, c.is_deleted,
       EXISTS (SELECT 1 FROM confirmations b WHERE b.giver_id = c.receiver_id AND b.receiver_id = c.giver_id) AS reciprocated
FROM confirmations c
JOIN users r ON r.user_id = c.receiver_id
JOIN users g ON g.user_id = c.giver_id AND NOT g.is_hidden
