-- Summed versus true distinct counterparts per day.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH m AS (SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, user_id, receiver_id FROM message_actions WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00')
SELECT day, COUNT(*) AS messages,
       (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, receiver_id FROM m m2 WHERE m2.day = m.day)) AS summed_users_sent,
       COUNT(DISTINCT receiver_id) AS distinct_receivers, COUNT(DISTINCT user_id) AS distinct_senders
FROM m GROUP BY day
