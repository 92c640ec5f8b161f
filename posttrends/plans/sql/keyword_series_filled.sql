-- Posts per hour 0-23 for every counted label, zeros included.
WITH lab AS (SELECT p.hour, (SELECT r.label FROM keyword_rules r WHERE r.counted AND p.text IS NOT NULL AND contains(lower(p.text), r.needle) ORDER BY r.priority LIMIT 1) AS keyword FROM posts p WHERE p.hour BETWEEN 0 AND 23),
c AS (SELECT hour, keyword, count(*) AS n FROM lab GROUP BY ALL),
g AS (SELECT DISTINCT CAST(h AS INTEGER) AS hour, label AS keyword FROM keyword_rules, range(24) t(h) WHERE counted)
SELECT g.hour, g.keyword, coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (hour, keyword)
