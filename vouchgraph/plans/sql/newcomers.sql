SELECT u.user_id, u.user_name,
       CAST(coalesce((SELECT count(*) FROM confirmations c
                      WHERE c.receiver_id = u.user_id AND NOT c.is_deleted), 0) AS BIGINT) AS received,
       u.joined_at
FROM users u
WHERE NOT u.is_hidden AND NOT u.is_banned
  AND u.joined_at > TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 3 MONTH
