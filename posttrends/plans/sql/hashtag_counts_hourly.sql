-- Rows per (hour, hashtag), all hours.
SELECT hour, hashtag, count(*) AS n FROM hashtags GROUP BY ALL
