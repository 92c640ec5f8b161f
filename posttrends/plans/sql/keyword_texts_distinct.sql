-- Distinct extracted texts with copies, distinct authors and first hour.
SELECT p.text, count(*) AS copies, count(DISTINCT p.user_id) AS authors, min(p.hour) AS first_hour
FROM posts p
WHERE p.text IS NOT NULL AND EXISTS (SELECT 1 FROM keyword_rules r WHERE r.extracted AND contains(lower(p.text), r.needle))
GROUP BY p.text
