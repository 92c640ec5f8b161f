-- Posts per keyword label over all posts.
SELECT keyword, count(*) AS n FROM (
  SELECT (SELECT r.label FROM keyword_rules r
          WHERE r.counted AND p.text IS NOT NULL AND contains(lower(p.text), r.needle)
          ORDER BY r.priority LIMIT 1) AS keyword
  FROM posts p
) GROUP BY keyword
