-- Top 15 authors per block: block 0 = hours 0-12, block 1 = hours 12-24 (hour 12 in both).
WITH b AS (
  SELECT user_id, username, 0 AS block FROM posts WHERE hour BETWEEN 0 AND 12
  UNION ALL
  SELECT user_id, username, 1 AS block FROM posts WHERE hour BETWEEN 12 AND 24
), c AS (SELECT block, user_id, username, count(*) AS n FROM b GROUP BY ALL)
SELECT CAST(block AS INTEGER) AS block, rank, user_id, username, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY block ORDER BY n DESC, user_id, username) AS INTEGER) AS rank FROM c
) WHERE rank <= 15
