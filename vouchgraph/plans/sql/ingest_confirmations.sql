WITH ev AS (SELECT DISTINCT seq, giver_id, receiver_id, comment, ts_text FROM confirmation_events),
p AS (
  SELECT ev.seq, ev.giver_id, ev.receiver_id,
         (g.user_id IS NOT NULL AND r.user_id IS NOT NULL) AS known,
         CASE WHEN regexp_full_match(ev.ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(ev.ts_text, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM ev LEFT JOIN users g ON g.user_id = ev.giver_id LEFT JOIN users r ON r.user_id = ev.receiver_id
),
f AS (SELECT giver_id, receiver_id, min(seq) AS first_seq FROM p WHERE known AND ts IS NOT NULL GROUP BY 1, 2)
SELECT p.seq, p.giver_id, p.receiver_id,
       CASE WHEN NOT p.known THEN 'unknown_user'
            WHEN p.ts IS NULL THEN 'bad_timestamp'
            WHEN EXISTS (SELECT 1 FROM confirmations c WHERE c.giver_id = p.giver_id AND c.receiver_id = p.receiver_id)
                 OR p.seq <> f.first_seq THEN 'duplicate'
            ELSE 'accepted' END AS status
FROM p LEFT JOIN f ON f.giver_id = p.giver_id AND f.receiver_id = p.receiver_id
