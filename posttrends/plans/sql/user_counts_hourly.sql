-- Posts per (hour, user_id, username), all hours.
SELECT hour, user_id, username, count(*) AS n FROM posts GROUP BY ALL
