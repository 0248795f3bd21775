-- Rows lost to validation per log and reason.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH f AS (
    SELECT CASE WHEN user_id IS NULL OR time IS NULL THEN 'missing_key'
                WHEN action IS NULL OR action NOT IN ('view', 'like') THEN 'bad_action'
                WHEN NOT (time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00') THEN 'out_of_span' END AS reason FROM feed_actions
), m AS (
    SELECT CASE WHEN user_id IS NULL OR receiver_id IS NULL OR time IS NULL THEN 'missing_key'
                WHEN NOT (time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00') THEN 'out_of_span' END AS reason FROM message_actions
)
SELECT 'feed_actions' AS source_table, reason, COUNT(*) AS rows FROM f WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'message_actions', reason, COUNT(*) FROM m WHERE reason IS NOT NULL GROUP BY reason
