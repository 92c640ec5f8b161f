-- Uses the rows of the feed.
-- Posts and authors by event hour 0-23, language and keyword, in all eight groupings.
, labelled AS (
  SELECT hour, lang, user_id,
         (SELECT r.label FROM keyword_rules r
          WHERE r.counted AND p.text IS NOT NULL AND contains(lower(p.text), r.needle)
          ORDER BY r.priority LIMIT 1) AS keyword
  FROM posts_rows p WHERE hour BETWEEN 0 AND 23
)
SELECT grouping(hour) = 0 AS by_hour, grouping(lang) = 0 AS by_language, grouping(keyword) = 0 AS by_keyword,
       hour, lang AS language, keyword, count(*) AS posts, count(DISTINCT user_id) AS authors
FROM labelled GROUP BY CUBE (hour, lang, keyword) HAVING count(*) > 0
