-- Linearized likes with arm 0's mean user CTR.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH users AS (
    SELECT user_id, exp_group, CAST(count_if(action = 'like') AS BIGINT) AS likes,
           CAST(count_if(action = 'view') AS BIGINT) AS views,
           CAST(count_if(action = 'like') AS DOUBLE) / NULLIF(count_if(action = 'view'), 0) AS ctr
    FROM feed_actions
    WHERE time >= TIMESTAMPTZ '2024-09-27 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00' AND exp_group IN (0, 1, 2, 3)
    GROUP BY user_id, exp_group
), k AS (SELECT AVG(ctr) AS k FROM users WHERE exp_group = 0 AND ctr IS NOT NULL),
lin AS (SELECT u.user_id, u.exp_group, u.likes, u.views, k.k, u.likes - k.k * u.views AS lin_likes, u.ctr FROM users u, k)
SELECT user_id, exp_group, likes, views, k, lin_likes FROM lin
