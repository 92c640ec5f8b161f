-- Per rule: posts containing its needle, and posts whose keyword is its label.
WITH lab AS (SELECT p.text, (SELECT r.label FROM keyword_rules r WHERE r.counted AND p.text IS NOT NULL AND contains(lower(p.text), r.needle) ORDER BY r.priority LIMIT 1) AS keyword FROM posts p)
SELECT r.priority, r.label,
  (SELECT count(*) FROM posts p WHERE p.text IS NOT NULL AND contains(lower(p.text), r.needle)) AS hits,
  CASE WHEN r.counted THEN (SELECT count(*) FROM lab WHERE lab.keyword = r.label) ELSE 0 END AS wins
FROM keyword_rules r
