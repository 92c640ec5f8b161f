-- Authors with two or more distinct usernames.
SELECT user_id, CAST(count(DISTINCT username) AS INTEGER) AS names, count(*) AS posts,
       list_sort(list(DISTINCT username)) AS usernames
FROM posts GROUP BY user_id HAVING count(DISTINCT username) >= 2
