-- Feed metrics per 30-minute bucket and os over the monitor's window.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
SELECT (to_timestamp(floor(epoch(time) / 1800) * 1800) AT TIME ZONE 'UTC') AS bucket, os, COUNT(*) AS active_users,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS DOUBLE) / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE time >= TIMESTAMPTZ '2024-09-27 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-03 00:30:00+00'
GROUP BY 1, 2
