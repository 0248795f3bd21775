-- A/A check of arms 0 and 1 in the pre-period.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH users AS (
    SELECT user_id, exp_group, CAST(count_if(action = 'like') AS BIGINT) AS likes,
           CAST(count_if(action = 'view') AS BIGINT) AS views,
           CAST(count_if(action = 'like') AS DOUBLE) / NULLIF(count_if(action = 'view'), 0) AS ctr
    FROM feed_actions
    WHERE time >= TIMESTAMPTZ '2024-09-20 00:00:00+00' AND time < TIMESTAMPTZ '2024-09-27 00:00:00+00' AND exp_group IN (0, 1)
    GROUP BY user_id, exp_group
), mom AS (
    SELECT exp_group AS arm, COUNT(ctr) AS n, AVG(ctr) AS mean, var_samp(ctr) AS var
    FROM users WHERE ctr IS NOT NULL AND NOT isnan(ctr) GROUP BY ALL
), pairs(arm_a, arm_b) AS (VALUES (0, 1)), w AS (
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
)
SELECT arm_a, arm_b, n_a, n_b, (SELECT AVG(ctr) FROM users WHERE ctr IS NOT NULL) AS mean_ctr, t, df, p FROM welch
