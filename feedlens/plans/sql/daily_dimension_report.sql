-- Yesterday's dimension report for run date 2024-10-04.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH feed_daily AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, user_id, CASE WHEN gender = 0 THEN 'female' ELSE 'male' END AS gender, CASE WHEN age <= 17 THEN 'до 18' WHEN age <= 30 THEN '18-30' WHEN age <= 50 THEN '31-50' ELSE '50+' END AS age, os,
           CAST(count_if(action = 'view') AS BIGINT) AS views,
           CAST(count_if(action = 'like') AS BIGINT) AS likes
    FROM feed_actions
    WHERE time >= TIMESTAMPTZ '2024-10-03 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00'
    GROUP BY ALL
), msgs AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, user_id, receiver_id FROM message_actions WHERE time >= TIMESTAMPTZ '2024-10-03 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00'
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
), activity AS (
    SELECT COALESCE(f.day, m.day) AS day, COALESCE(f.user_id, m.user_id) AS user_id,
           f.gender, f.age, f.os, f.views, f.likes,
           m.messages_sent, m.users_sent, m.messages_received, m.users_received
    FROM feed_daily f FULL OUTER JOIN msg_daily m ON f.day = m.day AND f.user_id = m.user_id
), slices AS (
    SELECT day, 'gender' AS dimension, gender AS dimension_value, views, likes, messages_received, messages_sent, users_received, users_sent FROM activity
    UNION ALL
    SELECT day, 'os', os, views, likes, messages_received, messages_sent, users_received, users_sent FROM activity
    UNION ALL
    SELECT day, 'age', age, views, likes, messages_received, messages_sent, users_received, users_sent FROM activity
)
SELECT day AS event_date, dimension, dimension_value,
       CAST(COALESCE(SUM(views), 0) AS BIGINT) AS views,
       CAST(COALESCE(SUM(likes), 0) AS BIGINT) AS likes,
       CAST(COALESCE(SUM(messages_received), 0) AS BIGINT) AS messages_received,
       CAST(COALESCE(SUM(messages_sent), 0) AS BIGINT) AS messages_sent,
       CAST(COALESCE(SUM(users_received), 0) AS BIGINT) AS users_received,
       CAST(COALESCE(SUM(users_sent), 0) AS BIGINT) AS users_sent
FROM slices
WHERE dimension_value IS NOT NULL
GROUP BY day, dimension, dimension_value
