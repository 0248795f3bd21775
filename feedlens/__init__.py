"""Product analytics for a news-feed and messenger app, built on Spark DataFrames.

The package turns the app's two event logs (feed actions and messages) into the
tables a product team reads every day: a dimension report, KPI digests,
30-minute control-limit alerts, A/B readouts and experiment power plans.  Every
operator is a ``DataFrame -> DataFrame`` function; nothing collects user-level
rows to the driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
