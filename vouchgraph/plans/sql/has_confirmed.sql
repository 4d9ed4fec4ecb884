SELECT q.giver_id, q.receiver_id,
       EXISTS (SELECT 1 FROM confirmations c WHERE c.giver_id = q.giver_id AND c.receiver_id = q.receiver_id) AS "exists"
FROM (SELECT DISTINCT giver_id, receiver_id FROM confirmation_events) q
