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
v AS (
  SELECT CAST(acc.ts AS DATE) AS day, acc.receiver_id, r.user_name AS receiver_name, g.user_name AS giver_name
  FROM acc
  JOIN users g ON g.user_id = acc.giver_id AND NOT g.is_hidden
  JOIN users r ON r.user_id = acc.receiver_id AND NOT r.is_hidden
  WHERE strftime(acc.ts, '%H:%M:%S') <> '00:00:00'
)
SELECT day, receiver_id, max(receiver_name) AS receiver_name, CAST(count(*) AS BIGINT) AS n,
       list_sort(list(giver_name)) AS giver_names
FROM v GROUP BY day, receiver_id
