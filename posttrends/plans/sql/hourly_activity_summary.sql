-- One row per stored hour present in posts or hashtags.
WITH p AS (
  SELECT hour, count(*) AS posts, count(DISTINCT user_id) AS authors,
         count(*) FILTER (WHERE keyword IS NOT NULL) AS keyword_posts, count(*) FILTER (WHERE text IS NULL) AS null_texts
  FROM (SELECT p.hour, p.user_id, p.text, (SELECT r.label FROM keyword_rules r WHERE r.counted AND p.text IS NOT NULL AND contains(lower(p.text), r.needle) ORDER BY r.priority LIMIT 1) AS keyword FROM posts p) GROUP BY hour
), t AS (SELECT hour, count(*) AS tag_rows FROM hashtags GROUP BY hour)
SELECT coalesce(p.hour, t.hour) AS hour, coalesce(posts, 0) AS posts, coalesce(authors, 0) AS authors,
       coalesce(tag_rows, 0) AS tag_rows, coalesce(keyword_posts, 0) AS keyword_posts, coalesce(null_texts, 0) AS null_texts
FROM p FULL JOIN t ON p.hour = t.hour
