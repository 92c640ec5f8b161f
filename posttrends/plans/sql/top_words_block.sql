-- Top 15 non-stop words per block: block 0 = hours 0-12, block 1 = hours 12-24.
WITH p AS (
  SELECT 0 AS block, text FROM posts WHERE hour BETWEEN 0 AND 12 AND text IS NOT NULL
  UNION ALL
  SELECT 1 AS block, text FROM posts WHERE hour BETWEEN 12 AND 24 AND text IS NOT NULL
), w AS (SELECT block, unnest(string_split_regex(text, '[ \t\n\x0B\f\r]+')) AS word FROM p),
c AS (
  SELECT block, word, count(*) AS n FROM w
  WHERE word <> '' AND lower(word) NOT IN (SELECT lower(word) FROM stop_words WHERE word IS NOT NULL)
  GROUP BY ALL
)
SELECT CAST(block AS INTEGER) AS block, rank, word, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY block ORDER BY n DESC, word) AS INTEGER) AS rank FROM c
) WHERE rank <= 15
