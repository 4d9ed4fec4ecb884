WITH c AS (
  SELECT DISTINCT giver_id AS u, receiver_id AS v FROM confirmations
  WHERE NOT is_deleted AND giver_id <> receiver_id AND giver_id IN (SELECT user_id FROM users)
),
n AS (SELECT u, count(*) AS given FROM c GROUP BY u),
p AS (SELECT a.u AS user_a, b.u AS user_b, count(*) AS common FROM c a JOIN c b ON a.v = b.v AND a.u < b.u GROUP BY 1, 2)
SELECT user_a, user_b, common, common / (x.given + y.given - common) AS similarity, x.given AS given_a, y.given AS given_b
FROM p JOIN n x ON x.u = user_a JOIN n y ON y.u = user_b
WHERE common >= 3 AND similarity >= 0.5
