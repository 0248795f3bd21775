-- The 20 most active feed users of the two weeks.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH r AS (SELECT * FROM feed_actions WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00'),
u AS (SELECT user_id, COUNT(*) AS events, CAST(count_if(action = 'view') AS BIGINT) AS views,
             CAST(count_if(action = 'like') AS BIGINT) AS likes FROM r GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events, views, likes,
       events / (SELECT COUNT(*) FROM r) AS share
FROM u ORDER BY events DESC, user_id LIMIT 20
