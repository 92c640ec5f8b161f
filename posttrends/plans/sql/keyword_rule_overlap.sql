-- Posts containing both needles, for each pair of rules a before b by priority.
SELECT a.label AS label_a, b.label AS label_b, count(*) AS n
FROM keyword_rules a JOIN keyword_rules b ON a.priority < b.priority
JOIN posts p ON p.text IS NOT NULL AND contains(lower(p.text), a.needle) AND contains(lower(p.text), b.needle)
GROUP BY ALL
