-- Rows per stored hour and offset from the event hour of the timestamp.
SELECT hour, CAST(hour - floor((timestamp_ms - 1709542800000) / 3600000.0) AS INTEGER) AS "offset", count(*) AS n
FROM posts GROUP BY ALL
