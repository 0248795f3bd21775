-- Two-week audience and half of it.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
SELECT COUNT(DISTINCT user_id) AS audience, COUNT(DISTINCT user_id) / 2.0 AS per_arm FROM feed_actions WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00'
