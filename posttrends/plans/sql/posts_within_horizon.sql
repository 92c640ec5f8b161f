-- Posts of stored hours 0 to 23.
SELECT user_id, username, text, hour, timestamp_ms FROM posts WHERE hour BETWEEN 0 AND 23
