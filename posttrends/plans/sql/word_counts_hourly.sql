-- Non-stop word occurrences per (hour, word), all hours.
WITH w AS (SELECT hour, unnest(string_split_regex(text, '[ \t\n\x0B\f\r]+')) AS word FROM posts WHERE text IS NOT NULL)
SELECT hour, word, count(*) AS n FROM w WHERE word <> '' AND lower(word) NOT IN (SELECT lower(word) FROM stop_words WHERE word IS NOT NULL) GROUP BY ALL
