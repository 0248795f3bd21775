-- Final state of the continuous per-user daily counts.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, user_id, exp_group,
       CAST(count_if(action = 'view') AS BIGINT) AS views, CAST(count_if(action = 'like') AS BIGINT) AS likes
FROM feed_actions WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00' GROUP BY 1, 2, 3
