-- Mean and sd of each os and metric over the pre-period's buckets.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH fb AS (
SELECT (to_timestamp(floor(epoch(time) / 1800) * 1800) AT TIME ZONE 'UTC') AS bucket, os, COUNT(*) AS active_users,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS DOUBLE) / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-09-27 00:00:00+00'
GROUP BY 1, 2
), mb AS (
SELECT (to_timestamp(floor(epoch(time) / 1800) * 1800) AT TIME ZONE 'UTC') AS bucket, os, COUNT(*) AS messages
FROM message_actions
WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-09-27 00:00:00+00'
GROUP BY 1, 2
), points AS (
    SELECT os, 'active_users' AS metric, CAST(active_users AS DOUBLE) AS value FROM fb
    UNION ALL SELECT os, 'likes', CAST(likes AS DOUBLE) FROM fb
    UNION ALL SELECT os, 'views', CAST(views AS DOUBLE) FROM fb
    UNION ALL SELECT os, 'CTR', ctr FROM fb
    UNION ALL SELECT os, 'messages', CAST(messages AS DOUBLE) FROM mb
)
SELECT os, metric, AVG(value) AS mean, stddev_samp(value) AS sd
FROM points WHERE (os, metric) IN (SELECT (os, metric) FROM alert_rules) AND value IS NOT NULL GROUP BY os, metric
