-- Ten most used hashtags.
SELECT CAST(row_number() OVER (ORDER BY n DESC, hashtag) AS INTEGER) AS rank, hashtag AS label, n AS value
FROM (SELECT hashtag, count(*) AS n FROM hashtags GROUP BY ALL)
QUALIFY rank <= 10
