WITH n AS (
  SELECT CAST((SELECT count(*) FROM users WHERE NOT is_hidden AND NOT is_banned) AS BIGINT) AS users,
         CAST((SELECT count(*) FROM confirmations c
               JOIN users g ON g.user_id = c.giver_id AND NOT g.is_hidden
               JOIN users r ON r.user_id = c.receiver_id AND NOT r.is_hidden
               WHERE NOT c.is_deleted) AS BIGINT) AS confirmations,
         CAST(DATE '2027-01-01' - DATE '2008-02-08' AS INTEGER) AS days
)
SELECT users, confirmations, days,
       CASE WHEN days = 0 THEN NULL ELSE round_even(confirmations::DOUBLE / days, 3) END AS per_day,
       CAST(round(CASE WHEN days = 0 THEN NULL ELSE round_even(confirmations::DOUBLE / days, 3) END) AS BIGINT) AS per_day_shown
FROM n
