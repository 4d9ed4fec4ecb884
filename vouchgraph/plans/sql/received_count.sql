SELECT u.user_id,
       CAST(coalesce((SELECT count(*) FROM confirmations c WHERE c.receiver_id = u.user_id), 0) AS BIGINT) AS received_all,
       CAST(coalesce((SELECT count(*) FROM confirmations c JOIN users g ON g.user_id = c.giver_id
                      WHERE c.receiver_id = u.user_id AND NOT g.is_hidden), 0) AS BIGINT) AS received_visible
FROM users u
