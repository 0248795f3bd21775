-- The daily KPI message.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH k AS (
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(DISTINCT user_id) AS dau,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       CAST(count_if(action = 'like') AS DOUBLE) / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE time >= TIMESTAMPTZ '2024-10-03 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00'
GROUP BY 1
)
SELECT day, dau, views, likes, round_even(ctr, 2) AS ctr_2,
       'Report for ' || strftime(day, '%Y-%m-%d') || ':' || chr(10) ||
       'DAU - ' || dau || chr(10) || 'Views - ' || views || chr(10) ||
       'Likes - ' || likes || chr(10) || 'CTR - ' || COALESCE(CAST(round_even(ctr, 2) AS VARCHAR), 'null') AS text
FROM k
