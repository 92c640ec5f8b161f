-- Hourly counts (0-23, zero-filled) of the ten leading tags overall.
WITH tot AS (SELECT hashtag, count(*) AS n FROM hashtags GROUP BY ALL),
lead AS (SELECT hashtag, CAST(row_number() OVER (ORDER BY n DESC, hashtag) AS INTEGER) AS overall_rank FROM tot QUALIFY overall_rank <= 10),
c AS (SELECT hour, hashtag, count(*) AS n FROM hashtags GROUP BY ALL)
SELECT CAST(h AS INTEGER) AS hour, lead.hashtag, overall_rank, coalesce(c.n, 0) AS n
FROM lead CROSS JOIN range(24) t(h) LEFT JOIN c ON c.hour = h AND c.hashtag = lead.hashtag
