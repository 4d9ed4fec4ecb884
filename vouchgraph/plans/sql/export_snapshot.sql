SELECT DATE '2027-01-01' AS snapshot_date, 'users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM users
UNION ALL
SELECT DATE '2027-01-01', 'confirmations', CAST(count(*) AS BIGINT) FROM confirmations
