-- Share of each hour's posts (hours 0-23) per non-null keyword.
WITH lab AS (SELECT p.hour, (SELECT r.label FROM keyword_rules r WHERE r.counted AND p.text IS NOT NULL AND contains(lower(p.text), r.needle) ORDER BY r.priority LIMIT 1) AS keyword FROM posts p WHERE p.hour BETWEEN 0 AND 23),
c AS (SELECT hour, keyword, count(*) AS n FROM lab GROUP BY ALL),
t AS (SELECT hour, count(*) AS posts FROM lab GROUP BY ALL)
SELECT c.hour, c.keyword, c.n, t.posts, c.n / t.posts AS share FROM c JOIN t USING (hour) WHERE c.keyword IS NOT NULL
