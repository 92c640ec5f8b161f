-- Top 15 hashtags over all rows.
SELECT CAST(row_number() OVER (ORDER BY n DESC, hashtag) AS INTEGER) AS rank, hashtag, n
FROM (SELECT hashtag, count(*) AS n FROM hashtags GROUP BY ALL)
QUALIFY rank <= 15
