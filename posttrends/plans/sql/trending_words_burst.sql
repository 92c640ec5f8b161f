-- Per hour 1-23, words with n >= 10 scored by (n + 1) / (mean of the previous up to 3 hours + 1); top 15.
WITH w AS (SELECT hour, unnest(string_split_regex(text, '[ \t\n\x0B\f\r]+')) AS word FROM posts WHERE text IS NOT NULL AND hour BETWEEN 0 AND 23),
c AS (SELECT hour, word, count(*) AS n FROM w WHERE word <> '' AND lower(word) NOT IN (SELECT lower(word) FROM stop_words WHERE word IS NOT NULL) GROUP BY ALL),
s AS (
  SELECT c.hour, c.word, c.n,
    coalesce((SELECT sum(p.n) FROM c p WHERE p.word = c.word AND p.hour BETWEEN greatest(0, c.hour - 3) AND c.hour - 1), 0)
      / least(c.hour, 3) AS base
  FROM c WHERE c.hour BETWEEN 1 AND 23 AND c.n >= 10
)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY (n + 1) / (base + 1) DESC, n DESC, word) AS INTEGER) AS rank,
       word, n, base, (n + 1) / (base + 1) AS score
FROM s QUALIFY rank <= 15
