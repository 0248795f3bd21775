-- Welch and Mann-Whitney tests of user CTR for every pair of arms.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH users AS (
    SELECT user_id, exp_group, CAST(count_if(action = 'like') AS BIGINT) AS likes,
           CAST(count_if(action = 'view') AS BIGINT) AS views,
           CAST(count_if(action = 'like') AS DOUBLE) / NULLIF(count_if(action = 'view'), 0) AS ctr
    FROM feed_actions
    WHERE time >= TIMESTAMPTZ '2024-09-27 00:00:00+00' AND time < TIMESTAMPTZ '2024-10-04 00:00:00+00'
    GROUP BY user_id, exp_group
), present AS (SELECT DISTINCT exp_group FROM users),
mom AS (
    SELECT exp_group AS arm, COUNT(ctr) AS n, AVG(ctr) AS mean, var_samp(ctr) AS var
    FROM users WHERE ctr IS NOT NULL AND NOT isnan(ctr) GROUP BY ALL
), pairs(arm_a, arm_b) AS (VALUES (0, 1), (0, 2), (0, 3), (0, 4), (1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)), w AS (
    SELECT p.arm_a, p.arm_b, a.n AS n_a, b.n AS n_b, a.mean AS mean_a, b.mean AS mean_b,
           a.var / a.n AS va, b.var / b.n AS vb,
           (a.n >= 2 AND b.n >= 2 AND NOT (a.var = 0 AND b.var = 0)) AS ok
    FROM pairs p JOIN mom a ON a.arm = p.arm_a JOIN mom b ON b.arm = p.arm_b
), wt AS (
    SELECT *, CASE WHEN ok THEN (mean_a - mean_b) / sqrt(va + vb) END AS t,
           CASE WHEN ok THEN (va + vb) * (va + vb) / (va * va / (n_a - 1) + vb * vb / (n_b - 1)) END AS df
    FROM w
), welch AS (
    SELECT * EXCLUDE (va, vb, ok), CASE WHEN t IS NOT NULL THEN (SELECT 1 - 2 * (abs(t) / 2000.0 / 3) * SUM(
                CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(df * pi())
                * pow(1 + pow(i * abs(t) / 2000.0, 2) / df, -(df + 1) / 2))
            FROM range(0, 2001) r(i)) END AS p FROM wt
), pairs_mw(arm_a, arm_b) AS (VALUES (0, 1), (0, 2), (0, 3), (0, 4), (1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4)), s AS (
    SELECT exp_group, CAST(ctr AS DOUBLE) AS v FROM users
    WHERE ctr IS NOT NULL AND NOT isnan(ctr)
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
SELECT w.arm_a, w.arm_b, w.n_a, w.n_b, w.t, w.df, w.p AS p_welch, m.u, m.z, m.p AS p_mw
FROM welch w JOIN mw m USING (arm_a, arm_b)
