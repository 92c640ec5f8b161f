-- Top 15 hashtags per hour 0-23 by rows, ties by hashtag ascending.
SELECT hour, rank, hashtag, n FROM (
  SELECT hour, hashtag, n,
         CAST(row_number() OVER (PARTITION BY hour ORDER BY n DESC, hashtag) AS INTEGER) AS rank
  FROM (SELECT hour, hashtag, count(*) AS n FROM hashtags WHERE hour BETWEEN 0 AND 23 GROUP BY hour, hashtag)
) WHERE rank <= 15
