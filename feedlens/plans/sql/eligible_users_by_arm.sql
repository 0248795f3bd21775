-- Users reaching 30 weekly views per arm and week.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH rows AS (
    SELECT CASE WHEN time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-09-27 00:00:00+00' THEN 'pre' WHEN time >= TIMESTAMPTZ '2024-09-27 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00' THEN 'experiment' END AS week,
           exp_group, user_id, action FROM feed_actions
), per_user AS (
    SELECT week, exp_group, user_id, count_if(action = 'view') AS views FROM rows WHERE week IS NOT NULL GROUP BY ALL
)
SELECT week, exp_group, COUNT(*) AS users, CAST(count_if(views >= 30) AS BIGINT) AS eligible,
       count_if(views >= 30) / COUNT(*) AS share
FROM per_user GROUP BY ALL
