-- Deciles of views per user by a full sort of each arm.
WITH users AS (
    SELECT user_id, exp_group, count_if(action = 'view') AS views FROM feed_actions
    WHERE time >= TIMESTAMPTZ '2024-09-27 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00' GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY exp_group ORDER BY views) AS n, count(*) OVER (PARTITION BY exp_group) AS users
    FROM users
), deciles AS (
    SELECT exp_group, CAST(d AS INT) AS decile, users, min(views) AS views
    FROM ranked, range(1, 10) AS t(d) WHERE 10 * n >= d * users GROUP BY ALL
)
SELECT d.exp_group, d.decile, d.users, d.views, c.views AS control_views
FROM deciles d LEFT JOIN deciles c ON c.exp_group = 0 AND c.decile = d.decile
