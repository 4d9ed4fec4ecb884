WITH s AS (
  SELECT user_id, {'a': user_name, 'b': comment, 'c': joined_at, 'd': verified_at, 'e': is_hidden, 'f': is_banned} AS state
  FROM users
),
t AS (
  SELECT user_id, {'a': user_name, 'b': comment, 'c': joined_at, 'd': verified_at, 'e': is_hidden, 'f': is_banned} AS state
  FROM users_later
),
h AS (
  SELECT s.user_id, s.state, DATE '2026-10-01' AS valid_from,
         CASE WHEN t.user_id IS NULL OR s.state IS DISTINCT FROM t.state THEN DATE '2026-11-01' END AS valid_to
  FROM s LEFT JOIN t USING (user_id)
  UNION ALL
  SELECT t.user_id, t.state, DATE '2026-11-01', NULL
  FROM t LEFT JOIN s USING (user_id) WHERE s.user_id IS NULL OR s.state IS DISTINCT FROM t.state
)
SELECT user_id, state.a AS user_name, state.b AS comment, state.c AS joined_at, state.d AS verified_at,
       state.e AS is_hidden, state.f AS is_banned, valid_from, valid_to
FROM h
