-- The original word report: split at single spaces, split each piece again at
-- ASCII whitespace runs, drop stop words from that list, group by the list.
WITH stop AS (SELECT list(DISTINCT lower(word)) AS sw FROM stop_words WHERE word IS NOT NULL),
pieces AS (
  SELECT hour, unnest(string_split(text, ' ')) AS piece FROM posts
  WHERE hour BETWEEN 0 AND 23 AND text IS NOT NULL
), lists AS (
  SELECT hour, list_filter(string_split_regex(piece, '[ \t\n\x0B\f\r]+'), lambda x: NOT list_contains(sw, lower(x))) AS l
  FROM pieces, stop
), c AS (
  SELECT hour, array_to_string(l, '|') AS word, count(*) AS n FROM lists GROUP BY hour, l
)
SELECT hour, rank, word, n FROM (
  SELECT hour, word, n, CAST(row_number() OVER (PARTITION BY hour ORDER BY n DESC, word) AS INTEGER) AS rank FROM c
) WHERE rank <= 15
