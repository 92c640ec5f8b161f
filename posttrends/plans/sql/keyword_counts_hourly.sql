-- Posts per keyword label (first counted rule by priority whose needle is in lower(text)) per hour 0-23.
SELECT hour, keyword, count(*) AS n FROM (
  SELECT p.hour,
         (SELECT r.label FROM keyword_rules r
          WHERE r.counted AND p.text IS NOT NULL AND contains(lower(p.text), r.needle)
          ORDER BY r.priority LIMIT 1) AS keyword
  FROM posts p WHERE p.hour BETWEEN 0 AND 23
) GROUP BY hour, keyword
