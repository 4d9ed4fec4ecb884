SELECT strftime(c.confirmed_at, '%Y-%m') AS year_month, 0 AS grp, CAST(count(*) AS BIGINT) AS n
FROM confirmations c
JOIN users g ON g.user_id = c.giver_id AND NOT g.is_hidden
JOIN users r ON r.user_id = c.receiver_id AND NOT r.is_hidden
WHERE NOT c.is_deleted
GROUP BY 1
