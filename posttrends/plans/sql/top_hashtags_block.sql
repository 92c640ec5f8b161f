-- Top 15 hashtags per block: block 0 = hours 0-12, block 1 = hours 12-24.
WITH b AS (
  SELECT hashtag, 0 AS block FROM hashtags WHERE hour BETWEEN 0 AND 12
  UNION ALL
  SELECT hashtag, 1 AS block FROM hashtags WHERE hour BETWEEN 12 AND 24
), c AS (SELECT block, hashtag, count(*) AS n FROM b GROUP BY ALL)
SELECT CAST(block AS INTEGER) AS block, rank, hashtag, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY block ORDER BY n DESC, hashtag) AS INTEGER) AS rank FROM c
) WHERE rank <= 15
