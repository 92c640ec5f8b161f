-- Top 15 (user_id, username) pairs per hour 0-23 by posts.
SELECT hour, rank, user_id, username, n FROM (
  SELECT hour, user_id, username, n,
         CAST(row_number() OVER (PARTITION BY hour ORDER BY n DESC, user_id, username) AS INTEGER) AS rank
  FROM (SELECT hour, user_id, username, count(*) AS n FROM posts WHERE hour BETWEEN 0 AND 23
        GROUP BY hour, user_id, username)
) WHERE rank <= 15
