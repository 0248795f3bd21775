-- Sessions per day; a pause of more than 30 minutes ends one.
WITH events AS (
    SELECT user_id, time, action, 0 AS message FROM feed_actions WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00'
    UNION ALL SELECT user_id, time, NULL, 1 FROM message_actions WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00'
), marked AS (
    SELECT *, coalesce(time - lag(time) OVER w > INTERVAL 30 MINUTE, true) AS begins
    FROM events WINDOW w AS (PARTITION BY user_id ORDER BY time)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY time RANGE UNBOUNDED PRECEDING) AS session FROM marked
), sessions AS (
    SELECT user_id, session, CAST(min(time) AT TIME ZONE 'UTC' AS DATE) AS day, epoch(max(time)) - epoch(min(time)) AS seconds,
           count(*) AS events, count_if(action = 'view') AS views, count_if(action = 'like') AS likes, sum(message) AS messages
    FROM numbered GROUP BY user_id, session
)
SELECT day, count(*) AS sessions, count(DISTINCT user_id) AS users, sum(events) AS events, sum(views) AS views,
       sum(likes) AS likes, sum(messages) AS messages, count_if(events = 1) AS single_event,
       avg(seconds) AS mean_seconds, median(seconds) AS median_seconds
FROM sessions GROUP BY day
