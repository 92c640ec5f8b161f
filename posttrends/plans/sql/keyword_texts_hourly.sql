-- Texts of posts in hours 0-23 containing the needle of any extracted rule.
SELECT p.hour, p.text FROM posts p
WHERE p.hour BETWEEN 0 AND 23 AND p.text IS NOT NULL
  AND EXISTS (SELECT 1 FROM keyword_rules r WHERE r.extracted AND contains(lower(p.text), r.needle))
