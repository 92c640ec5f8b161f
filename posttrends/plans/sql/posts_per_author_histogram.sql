-- Authors per post count.
SELECT posts, count(*) AS authors FROM (SELECT user_id, count(*) AS posts FROM posts GROUP BY ALL) GROUP BY posts
