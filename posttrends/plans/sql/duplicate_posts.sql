-- Identical post rows occurring two or more times.
SELECT user_id, username, text, hour, timestamp_ms, count(*) AS copies FROM posts GROUP BY ALL HAVING count(*) >= 2
