-- Lower-case folds with several exact spellings.
WITH s AS (SELECT lower(hashtag) AS folded, hashtag, count(*) AS n FROM hashtags GROUP BY ALL)
SELECT folded, CAST(count(*) AS INTEGER) AS spellings, sum(n) AS n, arg_min(hashtag, (-n, hashtag)) AS top_spelling
FROM s GROUP BY folded HAVING count(*) >= 2
