-- Per hour 0-23, the posts of ten authors that best match the hour's top 15 words (BM25, k1 = 1.2, b = 0.75).
WITH stop AS (SELECT DISTINCT lower(word) AS word FROM stop_words WHERE word IS NOT NULL),
all_words AS (
  SELECT hour, unnest(string_split_regex(text, '[ \t\n\x0B\f\r]+')) AS word
  FROM posts WHERE hour BETWEEN 0 AND 23 AND text IS NOT NULL
), query AS (
  SELECT hour, word FROM (
    SELECT hour, word, row_number() OVER (PARTITION BY hour ORDER BY count(*) DESC, word) AS rank FROM all_words
    WHERE word <> '' AND lower(word) NOT IN (SELECT word FROM stop) GROUP BY hour, word
  ) WHERE rank <= 15
), docs AS (
  SELECT hour, user_id, text FROM posts WHERE hour BETWEEN 0 AND 23 AND text IS NOT NULL GROUP BY ALL
), words AS (
  SELECT hour, user_id, text, word FROM (
    SELECT hour, user_id, text, unnest(string_split_regex(text, '[ \t\n\x0B\f\r]+')) AS word FROM docs
  ) WHERE word <> '' AND lower(word) NOT IN (SELECT word FROM stop)
), lengths AS (
  SELECT d.hour, d.user_id, d.text, count(w.word) AS len FROM docs d
  LEFT JOIN words w ON w.hour = d.hour AND w.user_id = d.user_id AND w.text = d.text GROUP BY ALL
), stats AS (SELECT hour, count(*) AS n, avg(len) AS mean FROM lengths GROUP BY hour),
hits AS (
  SELECT w.hour, w.user_id, w.text, w.word, count(*) AS tf, any_value(l.len) AS len
  FROM words w JOIN query q ON q.hour = w.hour AND q.word = w.word
  JOIN lengths l ON l.hour = w.hour AND l.user_id = w.user_id AND l.text = w.text
  GROUP BY w.hour, w.user_id, w.text, w.word
), df AS (SELECT hour, word, count(*) AS df FROM hits GROUP BY ALL),
scored AS (
  SELECT h.hour, h.user_id, h.text,
         round(sum(ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * 2.2 * h.tf / (h.tf + 1.2 * (0.25 + 0.75 * h.len / s.mean))), 6) AS score
  FROM hits h JOIN df d ON d.hour = h.hour AND d.word = h.word JOIN stats s ON s.hour = h.hour
  GROUP BY h.hour, h.user_id, h.text
), first AS (
  SELECT * FROM scored
  QUALIFY row_number() OVER (PARTITION BY hour, user_id ORDER BY score DESC, text) = 1
)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY score DESC, text, user_id) AS INTEGER) AS rank, user_id, text, score
FROM first QUALIFY rank <= 10
