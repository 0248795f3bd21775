-- The monitor's per-rule summary against limits fitted on the pre-period.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH pfb AS (
SELECT (to_timestamp(floor(epoch(time) / 1800) * 1800) AT TIME ZONE 'UTC') AS bucket, os, COUNT(*) AS active_users,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS DOUBLE) / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-09-27 00:00:00+00'
GROUP BY 1, 2
), pmb AS (
SELECT (to_timestamp(floor(epoch(time) / 1800) * 1800) AT TIME ZONE 'UTC') AS bucket, os, COUNT(*) AS messages
FROM message_actions
WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-09-27 00:00:00+00'
GROUP BY 1, 2
), ppoints AS (
    SELECT os, 'active_users' AS metric, CAST(active_users AS DOUBLE) AS value FROM pfb
    UNION ALL SELECT os, 'likes', CAST(likes AS DOUBLE) FROM pfb
    UNION ALL SELECT os, 'views', CAST(views AS DOUBLE) FROM pfb
    UNION ALL SELECT os, 'CTR', ctr FROM pfb
    UNION ALL SELECT os, 'messages', CAST(messages AS DOUBLE) FROM pmb
), fitted AS (
    SELECT os, metric, AVG(value) AS mean, stddev_samp(value) AS sd
    FROM ppoints WHERE (os, metric) IN (SELECT (os, metric) FROM alert_rules) AND value IS NOT NULL GROUP BY os, metric
), fb AS (
SELECT (to_timestamp(floor(epoch(time) / 1800) * 1800) AT TIME ZONE 'UTC') AS bucket, os, COUNT(*) AS active_users,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS DOUBLE) / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE time >= TIMESTAMPTZ '2024-09-27 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-03 00:30:00+00'
GROUP BY 1, 2
), mb AS (
SELECT (to_timestamp(floor(epoch(time) / 1800) * 1800) AT TIME ZONE 'UTC') AS bucket, os, COUNT(*) AS messages
FROM message_actions
WHERE time >= TIMESTAMPTZ '2024-09-27 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-03 00:30:00+00'
GROUP BY 1, 2
), points AS (
    SELECT os, 'active_users' AS metric, bucket, CAST(active_users AS DOUBLE) AS value FROM fb
    UNION ALL SELECT os, 'likes', bucket, CAST(likes AS DOUBLE) FROM fb
    UNION ALL SELECT os, 'views', bucket, CAST(views AS DOUBLE) FROM fb
    UNION ALL SELECT os, 'CTR', bucket, ctr FROM fb
    UNION ALL SELECT os, 'messages', bucket, CAST(messages AS DOUBLE) FROM mb
), banded AS (
    SELECT p.os, p.metric, p.bucket, p.value,
           r.mean - 3 * r.sd AS lower, r.mean + 3 * r.sd AS upper,
           r.mean - 1.96 * r.sd AS warn_lower, r.mean + 1.96 * r.sd AS warn_upper
    FROM points p JOIN (SELECT DISTINCT os, metric, mean, sd FROM fitted) r
      ON p.os = r.os AND p.metric = r.metric
), flagged AS (
    SELECT *, CASE WHEN value > upper OR value < lower THEN 'outlier' ELSE 'ok' END AS status
    FROM banded
), summary AS (
    SELECT os, metric, MAX(bucket) AS latest_bucket, arg_max(value, bucket) AS latest_value,
           CAST(count_if(status = 'outlier') AS BIGINT) AS outliers,
           list_sort(list(bucket) FILTER (WHERE status = 'outlier')) AS outlier_times,
           COUNT(value) AS points
    FROM flagged GROUP BY os, metric
)
SELECT r.os, r.metric, s.latest_bucket, s.latest_value, COALESCE(s.outliers, 0) AS outliers,
       COALESCE(s.outlier_times, []::TIMESTAMP[]) AS outlier_times, COALESCE(s.points, 0) AS points
FROM (SELECT DISTINCT os, metric FROM fitted) r
LEFT JOIN summary s ON r.os = s.os AND r.metric = s.metric
