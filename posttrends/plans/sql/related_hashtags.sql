-- Uses the rows of the feed.
-- For each hashtag, the ten others whose authors overlap most with its own.
, audience AS (SELECT DISTINCT hashtag, user_id FROM tag_rows),
sizes AS (SELECT hashtag, count(*) AS n FROM audience GROUP BY hashtag),
shared AS (
  SELECT a.hashtag, b.hashtag AS related, count(*) AS shared
  FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.hashtag <> b.hashtag GROUP BY ALL
), scored AS (
  SELECT s.*, s.shared / (x.n + y.n - s.shared) AS similarity
  FROM shared s JOIN sizes x ON x.hashtag = s.hashtag JOIN sizes y ON y.hashtag = s.related
)
SELECT hashtag, CAST(row_number() OVER (PARTITION BY hashtag ORDER BY similarity DESC, shared DESC, related) AS INTEGER) AS rank,
       related, shared, similarity
FROM scored QUALIFY rank <= 10
