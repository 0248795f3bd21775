-- Every like with the latest view of the same post by the same user at or before it.
WITH feed AS (
    SELECT user_id, post_id, action, time FROM feed_actions
    WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00'
), likes AS (
    SELECT user_id, post_id, time, count(*) AS likes FROM feed WHERE action = 'like' GROUP BY ALL
)
SELECT l.user_id, l.post_id, l.time, l.likes, max(v.time) AS viewed_at, epoch(l.time) - epoch(max(v.time)) AS seconds
FROM likes l LEFT JOIN (SELECT DISTINCT user_id, post_id, time FROM feed WHERE action = 'view') v
    ON v.user_id = l.user_id AND v.post_id = l.post_id AND v.time <= l.time
GROUP BY l.user_id, l.post_id, l.time, l.likes
