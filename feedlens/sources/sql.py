"""Analyst SQL over the app's tables.

Queries name tables as ``{placeholders}`` (``FROM {feed_actions}``); each
placeholder is bound to the typed DataFrame of that table, so the SQL runs in
Spark's dialect with the same pushdown and pruning as the DataFrame API.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from feedlens.sources.tables import (
    Database, read_alert_rules, read_deliveries, read_feed, read_messages, read_report_history,
)

READERS = {
    "feed_actions": read_feed,
    "message_actions": read_messages,
    "alert_rules": read_alert_rules,
    "deliveries": read_deliveries,
    "report_history": read_report_history,
}

# The weekly KPI query as an analyst would write it against the feed.
WEEKLY_KPIS_SQL = """
SELECT to_date(convert_timezone('UTC', time)) AS day,
       count(DISTINCT user_id) AS dau,
       count_if(action = 'view') AS views,
       count_if(action = 'like') AS likes,
       try_divide(count_if(action = 'like'), count_if(action = 'view')) AS ctr
FROM {feed_actions}
WHERE time >= :start AND time < :end
GROUP BY 1
ORDER BY day
"""


def placeholders(text: str) -> set[str]:
    """Names written as ``{name}`` in a SQL text."""
    return set(re.findall(r"\{(\w+)\}", text))


def run_sql(spark: SparkSession, text: str, tables: str | Database, **params) -> DataFrame:
    """Run ``text`` with each ``{table}`` bound to that table of a folder or database.

    Named parameters (``:start``) are bound to ``params`` as typed literals.
    Write calendar days as ``to_date(convert_timezone('UTC', time))`` to get
    UTC days whatever the session time zone.
    """
    bound = {name: READERS[name](spark, tables) for name in placeholders(text) if name in READERS}
    return spark.sql(text, args=params or None, **bound)
