-- Views and likes per day, user, labels and os.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH feed_daily AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, user_id, CASE WHEN gender = 0 THEN 'female' ELSE 'male' END AS gender, CASE WHEN age <= 17 THEN 'до 18' WHEN age <= 30 THEN '18-30' WHEN age <= 50 THEN '31-50' ELSE '50+' END AS age, os,
           CAST(count_if(action = 'view') AS BIGINT) AS views,
           CAST(count_if(action = 'like') AS BIGINT) AS likes
    FROM feed_actions
    WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00'
    GROUP BY ALL
)
SELECT day, user_id, gender, age, os, views, likes FROM feed_daily
