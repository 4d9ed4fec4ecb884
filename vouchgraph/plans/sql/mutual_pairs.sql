SELECT a.giver_id AS user_a, a.receiver_id AS user_b,
       least(a.confirmed_at, b.confirmed_at) AS first_at, greatest(a.confirmed_at, b.confirmed_at) AS second_at
FROM confirmations a
JOIN confirmations b ON b.giver_id = a.receiver_id AND b.receiver_id = a.giver_id
WHERE a.giver_id < a.receiver_id AND NOT a.is_deleted AND NOT b.is_deleted
