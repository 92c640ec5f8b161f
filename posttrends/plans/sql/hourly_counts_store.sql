-- All untruncated hourly counts in one table.
WITH w AS (SELECT hour, unnest(string_split_regex(text, '[ \t\n\x0B\f\r]+')) AS word FROM posts WHERE text IS NOT NULL)
SELECT 'hashtag' AS dimension, hour, hashtag AS item, NULL::VARCHAR AS item2, count(*) AS n FROM hashtags GROUP BY ALL
UNION ALL
SELECT 'user', hour, user_id, username, count(*) FROM posts GROUP BY ALL
UNION ALL
SELECT 'keyword', hour, keyword, NULL, count(*) FROM (SELECT p.hour, (SELECT r.label FROM keyword_rules r WHERE r.counted AND p.text IS NOT NULL AND contains(lower(p.text), r.needle) ORDER BY r.priority LIMIT 1) AS keyword FROM posts p) GROUP BY ALL
UNION ALL
SELECT 'word', hour, word, NULL, count(*) FROM w WHERE word <> '' AND lower(word) NOT IN (SELECT lower(word) FROM stop_words WHERE word IS NOT NULL) GROUP BY ALL
