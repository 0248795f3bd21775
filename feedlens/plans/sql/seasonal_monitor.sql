-- Half-hours of the last week against the same time, and the half-hours beside it, on the seven days before.
WITH rows AS (
    SELECT os, CASE action WHEN 'view' THEN 'views' WHEN 'like' THEN 'likes' END AS metric, time FROM feed_actions
    UNION ALL SELECT os, 'messages', time FROM message_actions
), counts AS (
    SELECT os, metric, to_timestamp(floor(epoch(time) / 1800) * 1800) AS bucket, count(*) AS n
    FROM rows WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00' GROUP BY ALL
), series AS (
    SELECT os, metric, bucket, coalesce(n, 0) AS value
    FROM (SELECT os, metric, to_timestamp(epoch(TIMESTAMPTZ '2024-09-20 00:00:00+00') + 1800 * i) AS bucket
          FROM (VALUES ('Android'), ('iOS')) o(os), (VALUES ('views'), ('likes'), ('messages')) m(metric), range(672) r(i))
    LEFT JOIN counts USING (os, metric, bucket)
), usual AS (
    SELECT os, metric, to_timestamp(epoch(bucket) + 86400 * d + 1800 * j) AS bucket, avg(value) AS expected, stddev_samp(value) AS sd
    FROM series, range(1, 8) a(d), range(-1, 2) b(j) GROUP BY ALL
)
SELECT os, metric, bucket, value, expected, sd, CASE WHEN value < expected - 3 * sd THEN 'low'
       WHEN value > expected + 3 * sd THEN 'high' ELSE 'ok' END AS status
FROM series JOIN usual USING (os, metric, bucket) WHERE bucket >= TIMESTAMPTZ '2024-09-27 00:00:00+00'
