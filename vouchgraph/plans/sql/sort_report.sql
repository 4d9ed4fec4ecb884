WITH r AS (
  SELECT u.user_id, u.user_name, u.is_hidden,
         CASE WHEN u.is_hidden THEN 'Ex-Teilnehmer' ELSE u.user_name END AS display_name,
         CAST(coalesce((SELECT count(*) FROM confirmations c JOIN users g ON g.user_id = c.giver_id
                        WHERE c.receiver_id = u.user_id AND NOT g.is_hidden), 0) AS BIGINT) AS received_count
  FROM users u WHERE NOT u.is_banned
)
SELECT CAST(row_number() OVER (ORDER BY is_hidden, lower(trim(display_name, ' ')) NULLS LAST,
                               rtrim(user_name, ' ') COLLATE NOCASE.NOACCENT, user_id) AS BIGINT) AS position,
       user_id, display_name, received_count
FROM r
