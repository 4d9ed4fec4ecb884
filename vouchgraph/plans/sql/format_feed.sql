SELECT giver_id, receiver_id,
       coalesce(strftime(confirmed_at, '%Y-%m-%d'), '') AS date_text,
       coalesce(strftime(confirmed_at, '%H:%M'), '') AS time_text,
       CASE WHEN is_deleted THEN 'ja' ELSE 'nein' END AS deleted_text,
       regexp_replace(comment, '\[\[([^}]*)\]\]',
                      '<a href="https://de.wikipedia.org/wiki/\1">[[\1]]</a>', 'gs') AS comment_html
FROM confirmations
