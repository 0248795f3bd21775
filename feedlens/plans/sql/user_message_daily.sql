-- Message measures per sender and day.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH msgs AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, user_id, receiver_id FROM message_actions WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00'
), sent AS (
    SELECT day, user_id, COUNT(*) AS messages_sent, COUNT(DISTINCT receiver_id) AS users_sent
    FROM msgs GROUP BY day, user_id
), received AS (
    SELECT day, receiver_id AS user_id, COUNT(*) AS messages_received,
           COUNT(DISTINCT user_id) AS users_received
    FROM msgs GROUP BY day, receiver_id
), msg_daily AS (
    SELECT COALESCE(s.day, r.day) AS day, COALESCE(s.user_id, r.user_id) AS user_id,
           CAST(COALESCE(s.messages_sent, 0) AS BIGINT) AS messages_sent,
           CAST(COALESCE(s.users_sent, 0) AS BIGINT) AS users_sent,
           CAST(COALESCE(r.messages_received, 0) AS BIGINT) AS messages_received,
           CAST(COALESCE(r.users_received, 0) AS BIGINT) AS users_received
    FROM sent s LEFT JOIN received r ON s.day = r.day AND s.user_id = r.user_id
)
SELECT day, user_id, messages_sent, users_sent, messages_received, users_received FROM msg_daily
