-- Final state of the continuous message bucket metrics.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
SELECT (to_timestamp(floor(epoch(time) / 1800) * 1800) AT TIME ZONE 'UTC') AS bucket, os, COUNT(*) AS messages
FROM message_actions
WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00'
GROUP BY 1, 2
