-- Pearson correlation of hourly series (0-23) for pairs of the 20 leading tags that vary.
WITH tot AS (SELECT hashtag, count(*) AS n FROM hashtags GROUP BY ALL),
lead AS (SELECT hashtag FROM tot QUALIFY row_number() OVER (ORDER BY n DESC, hashtag) <= 20),
c AS (SELECT hour, hashtag, count(*) AS n FROM hashtags GROUP BY ALL),
s AS (SELECT h AS hour, lead.hashtag, CAST(coalesce(c.n, 0) AS DOUBLE) AS x
      FROM lead CROSS JOIN range(24) t(h) LEFT JOIN c ON c.hour = h AND c.hashtag = lead.hashtag),
v AS (SELECT hashtag FROM s GROUP BY hashtag HAVING stddev_pop(x) > 0)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, corr(a.x, b.x) AS r
FROM s a JOIN s b ON a.hour = b.hour AND a.hashtag < b.hashtag
WHERE a.hashtag IN (SELECT hashtag FROM v) AND b.hashtag IN (SELECT hashtag FROM v)
GROUP BY ALL
