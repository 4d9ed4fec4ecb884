WITH d AS (
  SELECT CAST(m AS DATE) AS as_of
  FROM generate_series(TIMESTAMP '2008-03-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) t(m)
), v AS (
  SELECT c.confirmed_at FROM confirmations c
  JOIN users g ON g.user_id = c.giver_id AND NOT g.is_hidden
  JOIN users r ON r.user_id = c.receiver_id AND NOT r.is_hidden
  WHERE NOT c.is_deleted
)
SELECT d.as_of, CAST(d.as_of - DATE '2008-02-08' AS INTEGER) AS days,
       CAST((SELECT count(*) FROM v WHERE v.confirmed_at < d.as_of) AS BIGINT) AS n,
       CASE WHEN d.as_of = DATE '2008-02-08' THEN NULL
            ELSE round_even((SELECT count(*) FROM v WHERE v.confirmed_at < d.as_of)::DOUBLE
                            / (d.as_of - DATE '2008-02-08'), 3) END AS per_day
FROM d
