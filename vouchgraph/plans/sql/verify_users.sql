WITH ev AS (SELECT DISTINCT seq, giver_id, receiver_id, comment, ts_text FROM confirmation_events),
p AS (
  SELECT ev.seq, ev.giver_id, ev.receiver_id,
         (g.user_id IS NOT NULL AND r.user_id IS NOT NULL) AS known,
         CASE WHEN regexp_full_match(ev.ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(ev.ts_text, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM ev LEFT JOIN users g ON g.user_id = ev.giver_id LEFT JOIN users r ON r.user_id = ev.receiver_id
),
f AS (SELECT giver_id, receiver_id, min(seq) AS first_seq FROM p WHERE known AND ts IS NOT NULL GROUP BY 1, 2),
acc AS (
  SELECT p.seq, p.giver_id, p.receiver_id, p.ts FROM p JOIN f ON f.giver_id = p.giver_id AND f.receiver_id = p.receiver_id
  WHERE p.known AND p.ts IS NOT NULL AND p.seq = f.first_seq
    AND NOT EXISTS (SELECT 1 FROM confirmations c WHERE c.giver_id = p.giver_id AND c.receiver_id = p.receiver_id)
),
prior AS (SELECT receiver_id, count(*) AS n FROM confirmations GROUP BY 1),
ranked AS (
  SELECT acc.*, coalesce(prior.n, 0) + row_number() OVER (PARTITION BY acc.receiver_id ORDER BY acc.seq) AS cnt
  FROM acc LEFT JOIN prior ON prior.receiver_id = acc.receiver_id
),
q AS (
  SELECT receiver_id AS user_id, arg_min(ts, seq) AS first_at, arg_max(ts, seq) AS last_at
  FROM ranked WHERE cnt >= 3 GROUP BY 1
)
SELECT u.user_id, coalesce(u.verified_at, q.first_at) AS verified_at, q.last_at AS updated_at
FROM users u JOIN q ON q.user_id = u.user_id
WHERE coalesce(u.verified_at, q.first_at) IS DISTINCT FROM u.verified_at OR q.last_at IS DISTINCT FROM u.updated_at
