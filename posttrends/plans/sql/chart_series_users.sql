-- Ten most active (user_id, username) pairs, labelled by username.
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id, username) AS INTEGER) AS rank, username AS label, n AS value
FROM (SELECT user_id, username, count(*) AS n FROM posts GROUP BY ALL)
QUALIFY rank <= 10
