SELECT u.user_id,
       CAST(coalesce((SELECT count(*) FROM confirmations c WHERE c.giver_id = u.user_id), 0) AS BIGINT) AS given_all,
       CAST(coalesce((SELECT count(*) FROM confirmations c JOIN users r ON r.user_id = c.receiver_id
                      WHERE c.giver_id = u.user_id AND NOT r.is_hidden), 0) AS BIGINT) AS given_visible
FROM users u
