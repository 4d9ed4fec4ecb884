WITH u AS (
  SELECT user_id, date_trunc('month', joined_at)::DATE AS joined FROM users
  WHERE NOT is_hidden AND NOT is_banned AND joined_at < TIMESTAMP '2027-02-01'
),
s AS (SELECT joined, count(*) AS members FROM u GROUP BY joined),
m AS (SELECT joined, members, unnest(generate_series(joined, DATE '2027-01-01', INTERVAL 1 MONTH))::DATE AS month FROM s),
a AS (
  SELECT u.joined, date_trunc('month', c.confirmed_at)::DATE AS month, count(DISTINCT u.user_id) AS active
  FROM u JOIN confirmations c ON c.giver_id = u.user_id
  WHERE NOT c.is_deleted AND c.receiver_id IN (SELECT user_id FROM users WHERE NOT is_hidden)
  GROUP BY ALL
)
SELECT strftime(m.joined, '%Y-%m') AS cohort, CAST(date_diff('month', m.joined, m.month) AS INTEGER) AS months_since,
       m.members, coalesce(a.active, 0) AS active
FROM m LEFT JOIN a ON a.joined = m.joined AND a.month = m.month
