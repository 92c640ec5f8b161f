-- Top 15 (user_id, username) pairs over all posts.
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id, username) AS INTEGER) AS rank, user_id, username, n
FROM (SELECT user_id, username, count(*) AS n FROM posts GROUP BY ALL)
QUALIFY rank <= 15
