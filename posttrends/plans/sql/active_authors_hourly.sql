-- Posts, distinct authors and posts per author in hours 0-23.
SELECT hour, count(*) AS posts, count(DISTINCT user_id) AS authors, count(*) / count(DISTINCT user_id) AS per_author
FROM posts WHERE hour BETWEEN 0 AND 23 GROUP BY hour
