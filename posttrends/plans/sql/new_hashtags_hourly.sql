-- Tags whose smallest stored hour is h (0-23), with their rows in h.
WITH f AS (SELECT hashtag, min(hour) AS hour FROM hashtags GROUP BY ALL)
SELECT f.hour, f.hashtag, count(*) AS n FROM f JOIN hashtags h ON h.hashtag = f.hashtag AND h.hour = f.hour
WHERE f.hour BETWEEN 0 AND 23 GROUP BY ALL
