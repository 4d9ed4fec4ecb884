SELECT u.user_name, u.user_id, u.comment, u.is_hidden, u.is_banned, u.joined_at, u.verified_at,
       CAST(coalesce(gv.n, 0) AS BIGINT) AS given_count, CAST(coalesce(rc.n, 0) AS BIGINT) AS received_count
FROM users u
LEFT JOIN (SELECT c.giver_id AS id, count(*) AS n FROM confirmations c
           JOIN users r ON r.user_id = c.receiver_id WHERE NOT r.is_hidden GROUP BY 1) gv ON gv.id = u.user_id
LEFT JOIN (SELECT c.receiver_id AS id, count(*) AS n FROM confirmations c
           JOIN users g ON g.user_id = c.giver_id WHERE NOT g.is_hidden GROUP BY 1) rc ON rc.id = u.user_id
WHERE NOT u.is_hidden AND NOT u.is_banned
