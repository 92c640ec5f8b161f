-- Top 15 non-stop words over all posts.
WITH w AS (SELECT unnest(string_split_regex(text, '[ \t\n\x0B\f\r]+')) AS word FROM posts WHERE text IS NOT NULL),
c AS (
  SELECT word, count(*) AS n FROM w
  WHERE word <> '' AND lower(word) NOT IN (SELECT lower(word) FROM stop_words WHERE word IS NOT NULL)
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c QUALIFY rank <= 15
