-- Texts of all posts containing the needle of any extracted rule.
SELECT p.text FROM posts p
WHERE p.text IS NOT NULL
  AND EXISTS (SELECT 1 FROM keyword_rules r WHERE r.extracted AND contains(lower(p.text), r.needle))
