-- Per author: posts, distinct hours, first and last time, distinct names.
SELECT user_id, count(*) AS posts, CAST(count(DISTINCT hour) AS INTEGER) AS hours_active,
       min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms, CAST(count(DISTINCT username) AS INTEGER) AS names
FROM posts GROUP BY user_id
