-- Histogram of user CTR for arms 1 and 2 on 50 shared bins.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH users AS (
    SELECT user_id, exp_group, CAST(count_if(action = 'like') AS BIGINT) AS likes,
           CAST(count_if(action = 'view') AS BIGINT) AS views,
           CAST(count_if(action = 'like') AS DOUBLE) / NULLIF(count_if(action = 'view'), 0) AS ctr
    FROM feed_actions
    WHERE time >= TIMESTAMPTZ '2024-09-27 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00' AND exp_group IN (1, 2)
    GROUP BY user_id, exp_group
), vals AS (
    SELECT exp_group, CAST(ctr AS DOUBLE) AS x FROM users
    WHERE exp_group IN (1, 2) AND ctr IS NOT NULL AND NOT isnan(ctr)
), b AS (SELECT MIN(x) AS lo, MAX(x) AS hi, (MAX(x) - MIN(x)) / 50.0 AS w FROM vals),
g AS (SELECT v.exp_group, v.x, b.lo, b.hi, b.w,
             CAST(floor((v.x - b.lo) / b.w) AS INTEGER) + 1 AS guess FROM vals v, b WHERE b.hi > b.lo),
binned AS (
    SELECT exp_group, greatest(1, least(50,
        CASE WHEN x < lo + (guess - 1) * w THEN guess - 1 WHEN x >= lo + guess * w THEN guess + 1
             ELSE guess END)) AS bin FROM g
    UNION ALL
    SELECT v.exp_group, 1 FROM vals v, b WHERE b.hi = b.lo
), counts AS (SELECT exp_group, bin, COUNT(*) AS users FROM binned GROUP BY ALL),
grid AS (SELECT a.exp_group, r.bin FROM (VALUES (1), (2)) a(exp_group), range(1, 51) r(bin))
SELECT grid.exp_group, CAST(grid.bin AS INTEGER) AS bin, b.lo + (grid.bin - 1) * b.w AS bin_start,
       b.lo + grid.bin * b.w AS bin_end, COALESCE(c.users, 0) AS users
FROM grid CROSS JOIN b LEFT JOIN counts c ON c.exp_group = grid.exp_group AND c.bin = grid.bin
