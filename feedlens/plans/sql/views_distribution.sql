-- Users per weekly views value in the pre-period.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH per_user AS (
    SELECT user_id, CAST(count_if(action = 'view') AS BIGINT) AS views FROM feed_actions
    WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-09-27 00:00:00+00' GROUP BY user_id
), d AS (SELECT views, COUNT(*) AS users FROM per_user GROUP BY views)
SELECT views, users, users / (SELECT SUM(users) FROM d) AS p FROM d ORDER BY views
