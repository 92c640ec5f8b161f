-- Per hour 1-23, tags with n >= 5 ranked by growth over the previous hour, top 10.
WITH c AS (SELECT hour, hashtag, count(*) AS n FROM hashtags GROUP BY ALL),
g AS (
  SELECT c.hour, c.hashtag, c.n, coalesce(p.n, 0) AS prev, c.n - coalesce(p.n, 0) AS growth
  FROM c LEFT JOIN c p ON p.hour = c.hour - 1 AND p.hashtag = c.hashtag
  WHERE c.hour BETWEEN 1 AND 23 AND c.n >= 5 AND c.n - coalesce(p.n, 0) > 0
)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY growth DESC, n DESC, hashtag) AS INTEGER) AS rank,
       hashtag, n, prev, growth
FROM g QUALIFY rank <= 10
