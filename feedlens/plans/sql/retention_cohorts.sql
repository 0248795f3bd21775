-- Users of each source and first day who are active on each later day.
WITH active AS (
    SELECT DISTINCT user_id, source, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day
    FROM (SELECT user_id, source, time FROM feed_actions UNION ALL SELECT user_id, source, time FROM message_actions)
    WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00'
), cohorts AS (SELECT user_id, source, min(day) AS cohort_day FROM active GROUP BY ALL),
sizes AS (SELECT source, cohort_day, count(*) AS cohort_users FROM cohorts GROUP BY ALL),
back AS (
    SELECT source, cohort_day, day - cohort_day AS day_number, count(*) AS active_users
    FROM cohorts JOIN active USING (user_id, source) GROUP BY ALL
)
SELECT source, cohort_day, CAST(k AS INT) AS day_number, cohort_users,
       coalesce(active_users, 0) AS active_users, coalesce(active_users, 0) / cohort_users AS retention
FROM (SELECT * FROM sizes, range(14) r(k) WHERE cohort_day + CAST(k AS INT) <= DATE '2024-10-03') g
LEFT JOIN (SELECT source, cohort_day, day_number AS k, active_users FROM back) b USING (source, cohort_day, k)
