"""Typed readers for the tables of the app's analytics store.

The tables lie in a folder of Parquet files or in a catalog database; every
reader takes either (``read_feed(spark, "/data/app")``, ``read_feed(spark, Database("app"))``).

Every reader passes an explicit schema, so a file with drifted types fails at
read time instead of silently producing strings, and Spark prunes columns and
pushes filters straight into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
])

# A delivery of an event of either log.
DELIVERY_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("log", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    *FEED_SCHEMA.fields[2:],
])

ALERT_RULES_SCHEMA = T.StructType([
    T.StructField("os", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("sd", T.DoubleType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("dimension_value", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("messages_received", T.LongType()),
    T.StructField("messages_sent", T.LongType()),
    T.StructField("users_received", T.LongType()),
    T.StructField("users_sent", T.LongType()),
])

REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]


@dataclass(frozen=True)
class Database:
    """A catalog database, in place of a folder of Parquet tables."""

    name: str


def quote_name(name: str) -> str:
    """Backquote each part of a (possibly qualified) table name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str | Database, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` of a folder or database, with the columns and types of ``schema``."""
    if isinstance(tables, Database):
        return spark.table(quote_name(f"{tables.name}.{name}")).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(table_path(tables, name))


def read_feed(spark: SparkSession, tables: str | Database) -> DataFrame:
    """One row per view or like of a post (the largest table)."""
    return read_table(spark, tables, "feed_actions", FEED_SCHEMA)


def read_messages(spark: SparkSession, tables: str | Database) -> DataFrame:
    """One row per message sent, with the sender's attributes."""
    return read_table(spark, tables, "message_actions", MESSAGE_SCHEMA)


def read_alert_rules(spark: SparkSession, tables: str | Database) -> DataFrame:
    """Fixed limits (mean, sd) per OS and metric for the 30-minute monitor."""
    return read_table(spark, tables, "alert_rules", ALERT_RULES_SCHEMA)


def read_deliveries(spark: SparkSession, tables: str | Database) -> DataFrame:
    """Events of both logs as the collector delivered them, some more than once."""
    return read_table(spark, tables, "deliveries", DELIVERY_SCHEMA)


def read_report_history(spark: SparkSession, tables: str | Database) -> DataFrame:
    """The daily dimension report as earlier loads left it."""
    return read_table(spark, tables, "report_history", REPORT_SCHEMA)
