-- Mann-Whitney test of smoothed CTR, arm 1 against arm 2.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH users AS (
    SELECT user_id, exp_group, CAST(count_if(action = 'like') AS BIGINT) AS likes,
           CAST(count_if(action = 'view') AS BIGINT) AS views,
           CAST(count_if(action = 'like') AS DOUBLE) / NULLIF(count_if(action = 'view'), 0) AS ctr
    FROM feed_actions
    WHERE time >= TIMESTAMPTZ '2024-09-27 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00' AND exp_group IN (1, 2)
    GROUP BY user_id, exp_group
), pooled AS (
    SELECT exp_group, CAST(SUM(likes) AS DOUBLE) / NULLIF(SUM(views), 0) AS g FROM users GROUP BY exp_group
), smoothed AS (
    SELECT u.user_id, u.exp_group, u.likes, u.views, (u.likes + 5 * p.g) / (u.views + 5) AS smoothed_ctr
    FROM users u JOIN pooled p USING (exp_group)
), pairs_mw(arm_a, arm_b) AS (VALUES (1, 2)), s AS (
    SELECT exp_group, CAST(smoothed_ctr AS DOUBLE) AS v FROM smoothed
    WHERE smoothed_ctr IS NOT NULL AND NOT isnan(smoothed_ctr)
), ranked AS (
    SELECT p.arm_a, p.arm_b, s.exp_group, s.v,
           rank() OVER (PARTITION BY p.arm_a, p.arm_b ORDER BY s.v) AS r,
           COUNT(*) OVER (PARTITION BY p.arm_a, p.arm_b, s.v) AS tie
    FROM s JOIN pairs_mw p ON s.exp_group IN (p.arm_a, p.arm_b)
), ties AS (
    SELECT arm_a, arm_b, SUM(CAST(tie AS DOUBLE) * tie * tie - tie) AS tsum
    FROM (SELECT DISTINCT arm_a, arm_b, v, tie FROM ranked) GROUP BY ALL
), sums AS (
    SELECT arm_a, arm_b,
           CAST(count_if(exp_group = arm_a) AS DOUBLE) AS na,
           CAST(count_if(exp_group = arm_b) AS DOUBLE) AS nb,
           SUM(CASE WHEN exp_group = arm_a THEN r + (tie - 1) / 2.0 ELSE 0 END) AS ra
    FROM ranked GROUP BY ALL
), mw0 AS (
    SELECT s.*, t.tsum, s.ra - s.na * (s.na + 1) / 2 AS u,
           sqrt(s.na * s.nb / 12 * ((s.na + s.nb + 1) - t.tsum / ((s.na + s.nb) * (s.na + s.nb - 1)))) AS sigma
    FROM sums s JOIN ties t USING (arm_a, arm_b)
), mw1 AS (
    SELECT *, CASE WHEN na > 0 AND nb > 0 AND sigma > 0 THEN (abs(u - na * nb / 2) - 0.5) / sigma END AS z FROM mw0
), mw AS (
    SELECT arm_a, arm_b, CAST(na AS BIGINT) AS n_a, CAST(nb AS BIGINT) AS n_b, u, z,
           CASE WHEN z IS NOT NULL THEN least(1.0, (SELECT 1 - 2 * (z / 2000.0 / 3) * SUM(
                CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                * exp(-pow(i * z / 2000.0, 2) / 2) / sqrt(2 * pi()))
            FROM range(0, 2001) r(i))) END AS p
    FROM mw1
)
SELECT arm_a, arm_b, n_a, n_b, u, z, p FROM mw
