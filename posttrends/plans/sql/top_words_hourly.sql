-- Top 15 non-stop words per hour 0-23; words split at runs of ASCII whitespace.
WITH w AS (
  SELECT hour, unnest(string_split_regex(text, '[ \t\n\x0B\f\r]+')) AS word
  FROM posts WHERE hour BETWEEN 0 AND 23 AND text IS NOT NULL
), c AS (
  SELECT hour, word, count(*) AS n FROM w
  WHERE word <> '' AND lower(word) NOT IN (SELECT lower(word) FROM stop_words WHERE word IS NOT NULL)
  GROUP BY hour, word
)
SELECT hour, rank, word, n FROM (
  SELECT hour, word, n, CAST(row_number() OVER (PARTITION BY hour ORDER BY n DESC, word) AS INTEGER) AS rank FROM c
) WHERE rank <= 15
