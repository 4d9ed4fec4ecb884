WITH ms AS (
WITH spine AS (
  SELECT strftime(m, '%Y-%m') AS year_month
  FROM generate_series(TIMESTAMP '2008-02-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) t(m)
), ub AS (
  SELECT strftime(joined_at, '%Y-%m') AS year_month, CAST(verified_at IS NOT NULL AS INTEGER) AS grp, count(*) AS n
  FROM users WHERE NOT is_hidden AND NOT is_banned GROUP BY 1, 2
), cb AS (
  SELECT strftime(c.confirmed_at, '%Y-%m') AS year_month, count(*) AS n
  FROM confirmations c
  JOIN users g ON g.user_id = c.giver_id AND NOT g.is_hidden
  JOIN users r ON r.user_id = c.receiver_id AND NOT r.is_hidden
  WHERE NOT c.is_deleted GROUP BY 1
)
SELECT 'users' AS series, s.year_month,
       CAST(coalesce((SELECT n FROM ub WHERE ub.year_month = s.year_month AND grp = 0), 0) AS BIGINT) AS grp0,
       CAST(coalesce((SELECT n FROM ub WHERE ub.year_month = s.year_month AND grp = 1), 0) AS BIGINT) AS grp1,
       CAST(coalesce((SELECT sum(n) FROM ub WHERE ub.year_month = s.year_month), 0) AS BIGINT) AS total
FROM spine s
UNION ALL
SELECT 'confirmations', s.year_month,
       CAST(coalesce((SELECT n FROM cb WHERE cb.year_month = s.year_month), 0) AS BIGINT), CAST(0 AS BIGINT),
       CAST(coalesce((SELECT n FROM cb WHERE cb.year_month = s.year_month), 0) AS BIGINT)
FROM spine s
), m AS (
  SELECT u.year_month, u.grp0 AS unverified, u.grp1 AS verified, u.total AS new_users, c.total AS confirmations
  FROM ms u JOIN ms c ON c.year_month = u.year_month AND c.series = 'confirmations'
  WHERE u.series = 'users'
)
SELECT year_month, unverified, verified, new_users, confirmations,
       CAST(sum(unverified) OVER w AS BIGINT) AS year_unverified,
       CAST(sum(verified) OVER w AS BIGINT) AS year_verified,
       CAST(sum(new_users) OVER w AS BIGINT) AS year_new_users,
       CAST(sum(confirmations) OVER w AS BIGINT) AS year_confirmations
FROM m
WINDOW w AS (PARTITION BY substr(year_month, 1, 4))
