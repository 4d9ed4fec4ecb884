SELECT s.count_hidden, s.count_banned,
       CAST((SELECT count(*) FROM users u
             WHERE (s.count_hidden OR NOT u.is_hidden) AND (s.count_banned OR NOT u.is_banned)) AS BIGINT) AS n
FROM (VALUES (true, true), (true, false), (false, true), (false, false)) AS s(count_hidden, count_banned)
