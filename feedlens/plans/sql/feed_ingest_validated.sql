-- Valid feed rows with their UTC day (times as UTC wall clock).
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
SELECT * REPLACE (time AT TIME ZONE 'UTC' AS time), CAST(time AT TIME ZONE 'UTC' AS DATE) AS day FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL AND action IN ('view', 'like') AND time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00'
