-- The last delivery of each event, if it is valid.
WITH last AS (
    SELECT DISTINCT * FROM deliveries
    QUALIFY rank() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) = 1
)
SELECT event_id, loaded_at, log, user_id, post_id, receiver_id, action, time, gender, age, country, city, os, source,
       exp_group, CAST(time AS DATE) AS day
FROM last
WHERE log IN ('feed', 'message') AND user_id IS NOT NULL AND time IS NOT NULL
  AND (log = 'message' AND receiver_id IS NOT NULL OR log = 'feed' AND action IN ('view', 'like'))
  AND time >= TIMESTAMP '2024-09-20' AND time < TIMESTAMP '2024-10-06'
