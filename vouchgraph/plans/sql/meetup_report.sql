WITH c AS (
  SELECT giver_id, receiver_id, confirmed_at, comment FROM confirmations
  WHERE NOT is_deleted AND giver_id IN (SELECT user_id FROM users WHERE NOT is_hidden)
    AND receiver_id IN (SELECT user_id FROM users WHERE NOT is_hidden)
),
l AS (
  SELECT DISTINCT giver_id, receiver_id, confirmed_at,
         trim(replace(split_part(link, '|', 1), '_', ' '), ' ') AS page
  FROM (SELECT *, unnest(regexp_extract_all(comment, '\[\[([^\[\]]+)\]\]', 1)) AS link FROM c)
),
m AS (SELECT page, giver_id AS member FROM l UNION SELECT page, receiver_id FROM l)
SELECT page, count(*) AS confirmations, (SELECT count(*) FROM m WHERE m.page = l.page) AS members,
       min(confirmed_at) AS first_at, max(confirmed_at) AS last_at
FROM l WHERE page <> '' GROUP BY page
