-- Users per number of views in the pre-period and in the experiment week.
WITH users AS (
    SELECT user_id, time >= TIMESTAMPTZ '2024-09-27 00:00:00+00' AS later, count_if(action = 'view') AS views
    FROM feed_actions WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00' GROUP BY ALL
), counts AS (
    SELECT CAST(views AS BIGINT) AS views, count_if(NOT later) AS users_before, count_if(later) AS users_during FROM users GROUP BY 1
)
SELECT views, users_before, users_during,
       users_before / sum(users_before) OVER () AS p_before, users_during / sum(users_during) OVER () AS p_during,
       sum(users_before) OVER (ORDER BY views) / sum(users_before) OVER () AS cum_before,
       sum(users_during) OVER (ORDER BY views) / sum(users_during) OVER () AS cum_during
FROM counts
