-- Top 15 authors per block = hour div 12 over hours 0-23.
WITH c AS (
  SELECT CAST(hour // 12 AS INTEGER) AS block, user_id, username, count(*) AS n
  FROM posts WHERE hour BETWEEN 0 AND 23 GROUP BY ALL
)
SELECT block, rank, user_id, username, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY block ORDER BY n DESC, user_id, username) AS INTEGER) AS rank FROM c
) WHERE rank <= 15
