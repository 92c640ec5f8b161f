-- Row count and summed n per report and bucket of the ten-report suite.
SELECT 'top_hashtags_hourly' AS report, CAST(hour AS INTEGER) AS bucket, count(*) AS rows, CAST(sum(n) AS BIGINT) AS total_n
FROM (
SELECT hour, rank, hashtag, n FROM (
  SELECT hour, hashtag, n,
         CAST(row_number() OVER (PARTITION BY hour ORDER BY n DESC, hashtag) AS INTEGER) AS rank
  FROM (SELECT hour, hashtag, count(*) AS n FROM hashtags WHERE hour BETWEEN 0 AND 23 GROUP BY hour, hashtag)
) WHERE rank <= 15
) GROUP BY ALL
UNION ALL
SELECT 'top_users_hourly' AS report, CAST(hour AS INTEGER) AS bucket, count(*) AS rows, CAST(sum(n) AS BIGINT) AS total_n
FROM (
SELECT hour, rank, user_id, username, n FROM (
  SELECT hour, user_id, username, n,
         CAST(row_number() OVER (PARTITION BY hour ORDER BY n DESC, user_id, username) AS INTEGER) AS rank
  FROM (SELECT hour, user_id, username, count(*) AS n FROM posts WHERE hour BETWEEN 0 AND 23
        GROUP BY hour, user_id, username)
) WHERE rank <= 15
) GROUP BY ALL
UNION ALL
SELECT 'keyword_counts_hourly' AS report, CAST(hour AS INTEGER) AS bucket, count(*) AS rows, CAST(sum(n) AS BIGINT) AS total_n
FROM (
SELECT hour, keyword, count(*) AS n FROM (
  SELECT p.hour,
         (SELECT r.label FROM keyword_rules r
          WHERE r.counted AND p.text IS NOT NULL AND contains(lower(p.text), r.needle)
          ORDER BY r.priority LIMIT 1) AS keyword
  FROM posts p WHERE p.hour BETWEEN 0 AND 23
) GROUP BY hour, keyword
) GROUP BY ALL
UNION ALL
SELECT 'keyword_texts_hourly' AS report, CAST(hour AS INTEGER) AS bucket, count(*) AS rows, CAST(NULL AS BIGINT) AS total_n
FROM (
SELECT p.hour, p.text FROM posts p
WHERE p.hour BETWEEN 0 AND 23 AND p.text IS NOT NULL
  AND EXISTS (SELECT 1 FROM keyword_rules r WHERE r.extracted AND contains(lower(p.text), r.needle))
) GROUP BY ALL
UNION ALL
SELECT 'top_words_hourly' AS report, CAST(hour AS INTEGER) AS bucket, count(*) AS rows, CAST(sum(n) AS BIGINT) AS total_n
FROM (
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
) GROUP BY ALL
UNION ALL
SELECT 'top_users_block' AS report, CAST(block AS INTEGER) AS bucket, count(*) AS rows, CAST(sum(n) AS BIGINT) AS total_n
FROM (
WITH b AS (
  SELECT user_id, username, 0 AS block FROM posts WHERE hour BETWEEN 0 AND 12
  UNION ALL
  SELECT user_id, username, 1 AS block FROM posts WHERE hour BETWEEN 12 AND 24
), c AS (SELECT block, user_id, username, count(*) AS n FROM b GROUP BY ALL)
SELECT CAST(block AS INTEGER) AS block, rank, user_id, username, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY block ORDER BY n DESC, user_id, username) AS INTEGER) AS rank FROM c
) WHERE rank <= 15
) GROUP BY ALL
UNION ALL
SELECT 'keyword_texts_total' AS report, CAST(NULL AS INTEGER) AS bucket, count(*) AS rows, CAST(NULL AS BIGINT) AS total_n
FROM (
SELECT p.text FROM posts p
WHERE p.text IS NOT NULL
  AND EXISTS (SELECT 1 FROM keyword_rules r WHERE r.extracted AND contains(lower(p.text), r.needle))
) GROUP BY ALL
UNION ALL
SELECT 'keyword_counts_total' AS report, CAST(NULL AS INTEGER) AS bucket, count(*) AS rows, CAST(sum(n) AS BIGINT) AS total_n
FROM (
SELECT keyword, count(*) AS n FROM (
  SELECT (SELECT r.label FROM keyword_rules r
          WHERE r.counted AND p.text IS NOT NULL AND contains(lower(p.text), r.needle)
          ORDER BY r.priority LIMIT 1) AS keyword
  FROM posts p
) GROUP BY keyword
) GROUP BY ALL
UNION ALL
SELECT 'top_users_total' AS report, CAST(NULL AS INTEGER) AS bucket, count(*) AS rows, CAST(sum(n) AS BIGINT) AS total_n
FROM (
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id, username) AS INTEGER) AS rank, user_id, username, n
FROM (SELECT user_id, username, count(*) AS n FROM posts GROUP BY ALL)
QUALIFY rank <= 15
) GROUP BY ALL
UNION ALL
SELECT 'top_hashtags_total' AS report, CAST(NULL AS INTEGER) AS bucket, count(*) AS rows, CAST(sum(n) AS BIGINT) AS total_n
FROM (
SELECT CAST(row_number() OVER (ORDER BY n DESC, hashtag) AS INTEGER) AS rank, hashtag, n
FROM (SELECT hashtag, count(*) AS n FROM hashtags GROUP BY ALL)
QUALIFY rank <= 15
) GROUP BY ALL
