-- Top 15 authors by id, shown under the username of their latest row.
WITH u AS (SELECT user_id, count(*) AS n, arg_max(username, (timestamp_ms, username)) AS username FROM posts GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, username, n FROM u QUALIFY rank <= 15
