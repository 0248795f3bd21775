-- Exact repeated rows per log and day.
-- DuckDB over views named after the tables (feed_actions, message_actions, ...).
WITH f AS (SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS n FROM feed_actions GROUP BY ALL),
fd AS (SELECT day, COUNT(*) AS d FROM (SELECT DISTINCT *, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day FROM feed_actions) GROUP BY day),
m AS (SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS n FROM message_actions GROUP BY ALL),
md AS (SELECT day, COUNT(*) AS d FROM (SELECT DISTINCT *, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day FROM message_actions) GROUP BY day)
SELECT 'feed_actions' AS source_table, f.day, f.n AS rows, fd.d AS distinct_rows, f.n - fd.d AS repeated
FROM f JOIN fd USING (day)
UNION ALL
SELECT 'message_actions', m.day, m.n, md.d, m.n - md.d FROM m JOIN md USING (day)
