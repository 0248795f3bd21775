-- Per-user CTR smoothed toward the arm's pooled CTR (alpha 5).
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH users AS (
    SELECT user_id, exp_group, CAST(count_if(action = 'like') AS BIGINT) AS likes,
           CAST(count_if(action = 'view') AS BIGINT) AS views,
           CAST(count_if(action = 'like') AS DOUBLE) / NULLIF(count_if(action = 'view'), 0) AS ctr
    FROM feed_actions
    WHERE time >= TIMESTAMPTZ '2024-09-27 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00' AND exp_group IN (1, 2)
    GROUP BY user_id, exp_group
), pooled AS (
    SELECT exp_group, CAST(SUM(likes) AS DOUBLE) / NULLIF(SUM(views), 0) AS g FROM users GROUP BY exp_group
), smoothed AS (
    SELECT u.user_id, u.exp_group, u.likes, u.views, (u.likes + 5 * p.g) / (u.views + 5) AS smoothed_ctr
    FROM users u JOIN pooled p USING (exp_group)
)
SELECT * FROM smoothed
