-- Per hour 0-23: rows, null and empty texts, text length statistics in code points.
SELECT hour, count(*) AS posts, count(*) FILTER (WHERE text IS NULL) AS null_texts,
       count(*) FILTER (WHERE text = '') AS empty_texts,
       CAST(min(length(text)) AS INTEGER) AS min_len, CAST(max(length(text)) AS INTEGER) AS max_len,
       avg(length(text)) AS avg_len
FROM posts WHERE hour BETWEEN 0 AND 23 GROUP BY hour
