SELECT strftime(joined_at, '%Y-%m') AS year_month, CAST(verified_at IS NOT NULL AS INTEGER) AS grp,
       CAST(count(*) AS BIGINT) AS n
FROM users WHERE NOT is_hidden AND NOT is_banned
GROUP BY 1, 2
