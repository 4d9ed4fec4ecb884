SELECT c.giver_id, c.receiver_id, c.confirmed_at, c.comment, c.is_deleted
FROM confirmations c
WHERE (c.giver_id, c.receiver_id) IN (SELECT giver_id, receiver_id FROM confirmation_events)
