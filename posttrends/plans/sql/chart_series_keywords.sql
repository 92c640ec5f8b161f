-- Post count per matched keyword label over all posts (unmatched left out).
SELECT keyword AS label, count(*) AS value FROM (
  SELECT (SELECT r.label FROM keyword_rules r
          WHERE r.counted AND p.text IS NOT NULL AND contains(lower(p.text), r.needle)
          ORDER BY r.priority LIMIT 1) AS keyword
  FROM posts p
) WHERE keyword IS NOT NULL GROUP BY keyword
