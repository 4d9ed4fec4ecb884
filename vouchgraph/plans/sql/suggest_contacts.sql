WITH m AS (SELECT user_id FROM users WHERE NOT is_hidden AND NOT is_banned),
c AS (
  SELECT x.giver_id AS u, x.receiver_id AS v FROM confirmations x
  JOIN confirmations y ON y.giver_id = x.receiver_id AND y.receiver_id = x.giver_id AND NOT y.is_deleted
  WHERE NOT x.is_deleted AND x.giver_id <> x.receiver_id AND x.giver_id IN (FROM m) AND x.receiver_id IN (FROM m)
),
s AS (
  SELECT a.u AS user_id, b.u AS suggested_id, count(*) AS common FROM c a JOIN c b ON a.v = b.v AND a.u <> b.u
  WHERE NOT EXISTS (SELECT 1 FROM confirmations k WHERE k.giver_id = a.u AND k.receiver_id = b.u)
    AND NOT EXISTS (SELECT 1 FROM confirmations k WHERE k.giver_id = b.u AND k.receiver_id = a.u)
  GROUP BY 1, 2
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY common DESC, suggested_id) AS INTEGER) AS position,
       suggested_id, common
FROM s QUALIFY position <= 10
