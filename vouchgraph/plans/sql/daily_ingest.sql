WITH rq AS (SELECT DISTINCT seq, user_name, ts_text FROM signup_events),
p AS (
  SELECT rq.seq, rq.user_name, a.account_id AS user_id,
         CASE WHEN regexp_full_match(rq.ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(rq.ts_text, '%Y-%m-%d %H:%M:%S') END AS ts,
         lower(strip_accents(rtrim(rq.user_name, ' '))) AS k
  FROM rq LEFT JOIN accounts a ON a.account_name = rq.user_name
),
pf AS (SELECT k, min(seq) AS first_seq FROM p WHERE ts IS NOT NULL AND length(user_name) > 0 AND user_id IS NOT NULL GROUP BY k),
s AS (
  SELECT p.seq, p.user_name, p.user_id, p.ts,
         CASE WHEN p.ts IS NULL THEN 'bad_timestamp'
              WHEN length(p.user_name) = 0 OR p.user_id IS NULL THEN 'unknown_account'
              WHEN p.user_id IN (SELECT user_id FROM users)
                   OR p.k IN (SELECT lower(strip_accents(rtrim(user_name, ' '))) FROM users)
                   OR p.seq <> pf.first_seq THEN 'duplicate'
              ELSE 'accepted' END AS status
  FROM p LEFT JOIN pf ON pf.k = p.k
),
members AS (SELECT user_id FROM users UNION ALL SELECT user_id FROM s WHERE status = 'accepted'),
ev AS (SELECT DISTINCT seq, giver_id, receiver_id, comment, ts_text FROM confirmation_events),
e AS (
  SELECT ev.seq, ev.giver_id, ev.receiver_id,
         (ev.giver_id IN (SELECT user_id FROM members) AND ev.receiver_id IN (SELECT user_id FROM members)) AS known,
         CASE WHEN regexp_full_match(ev.ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(ev.ts_text, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM ev
),
f AS (SELECT giver_id, receiver_id, min(seq) AS first_seq FROM e WHERE known AND ts IS NOT NULL GROUP BY 1, 2)
SELECT e.seq, e.giver_id, e.receiver_id,
       CASE WHEN NOT e.known THEN 'unknown_user'
            WHEN e.ts IS NULL THEN 'bad_timestamp'
            WHEN EXISTS (SELECT 1 FROM confirmations c WHERE c.giver_id = e.giver_id AND c.receiver_id = e.receiver_id)
                 OR e.seq <> f.first_seq THEN 'duplicate'
            ELSE 'accepted' END AS status
FROM e LEFT JOIN f ON f.giver_id = e.giver_id AND f.receiver_id = e.receiver_id
