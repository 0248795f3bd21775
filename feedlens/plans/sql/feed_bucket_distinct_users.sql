-- Rows and distinct users per bucket and os.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
SELECT (to_timestamp(floor(epoch(time) / 1800) * 1800) AT TIME ZONE 'UTC') AS bucket, os, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users
FROM feed_actions
WHERE time >= TIMESTAMPTZ '2024-09-27 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-03 00:30:00+00'
GROUP BY 1, 2
