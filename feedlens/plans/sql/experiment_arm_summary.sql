-- One summary row per arm.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH users AS (
    SELECT user_id, exp_group, CAST(count_if(action = 'like') AS BIGINT) AS likes,
           CAST(count_if(action = 'view') AS BIGINT) AS views,
           CAST(count_if(action = 'like') AS DOUBLE) / NULLIF(count_if(action = 'view'), 0) AS ctr
    FROM feed_actions
    WHERE time >= TIMESTAMPTZ '2024-09-27 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00'
    GROUP BY user_id, exp_group
)
SELECT exp_group, COUNT(*) AS users, CAST(count_if(views = 0) AS BIGINT) AS zero_view_users,
       CAST(SUM(views) AS BIGINT) AS views, CAST(SUM(likes) AS BIGINT) AS likes,
       CAST(SUM(likes) AS DOUBLE) / NULLIF(SUM(views), 0) AS pooled_ctr, AVG(ctr) AS mean_user_ctr
FROM users GROUP BY exp_group
