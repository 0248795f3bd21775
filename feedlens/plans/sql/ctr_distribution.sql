-- User-days per daily CTR value in the pre-period.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH per_day AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, user_id, count_if(action = 'like') AS likes, count_if(action = 'view') AS views
    FROM feed_actions WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-09-27 00:00:00+00' GROUP BY 1, 2
), d AS (SELECT CAST(likes AS DOUBLE) / views AS ctr, COUNT(*) AS users FROM per_day WHERE views > 0 GROUP BY 1)
SELECT ctr, users, users / (SELECT SUM(users) FROM d) AS p FROM d
