-- Users per arm whose share of likes rose or fell clearly against their pre-period.
WITH users AS (
    SELECT user_id, exp_group,
           count_if(action = 'view' AND NOT later) AS v0, count_if(action = 'like' AND NOT later) AS l0,
           count_if(action = 'view' AND later) AS v1, count_if(action = 'like' AND later) AS l1
    FROM (SELECT *, time >= TIMESTAMPTZ '2024-09-27 00:00:00+00' AS later FROM feed_actions WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00')
    GROUP BY ALL
), shares AS (
    SELECT *, (l0 + l1) / (v0 + l0 + v1 + l1) AS s FROM users WHERE v0 + l0 > 0 AND v1 + l1 > 0
), tested AS (
    SELECT exp_group, v0 >= 30 AND v1 >= 30 AS active, CASE WHEN s IN (0, 1) THEN 0 ELSE
           (l1 / (v1 + l1) - l0 / (v0 + l0)) / sqrt(s * (1 - s) * (1 / (v0 + l0) + 1 / (v1 + l1))) END AS z
    FROM shares
)
SELECT exp_group, active, count(*) AS users, count_if(z > 1.96) AS up, count_if(z < -1.96) AS down,
       count_if(z > 1.96) / count(*) AS share_up, count_if(z < -1.96) / count(*) AS share_down
FROM tested GROUP BY ALL
