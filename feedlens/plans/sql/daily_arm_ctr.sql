-- Pooled CTR per arm and day.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, exp_group, COUNT(DISTINCT user_id) AS users,
       CAST(count_if(action = 'view') AS BIGINT) AS views, CAST(count_if(action = 'like') AS BIGINT) AS likes,
       CAST(count_if(action = 'like') AS DOUBLE) / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM feed_actions WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00' GROUP BY 1, 2
