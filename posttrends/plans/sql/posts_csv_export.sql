-- Posts after a CSV round trip: carriage returns come back as tabs; an empty
-- text comes back null (CSV cannot tell the two apart); all else unchanged.
SELECT user_id, username, nullif(replace(text, chr(13), chr(9)), '') AS text, hour, timestamp_ms FROM posts
