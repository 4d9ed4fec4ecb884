SELECT user_id, CASE WHEN is_hidden THEN 'Ex-Teilnehmer' ELSE user_name END AS display_name
FROM users
