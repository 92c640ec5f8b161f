-- Posts of stored hours 12 to 24, both included.
SELECT user_id, username, text, hour, timestamp_ms FROM posts WHERE hour BETWEEN 12 AND 24
