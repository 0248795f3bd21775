"""Readers and writers for the app's event logs and the report tables."""

from feedlens.sources.tables import (
    ALERT_RULES_SCHEMA, FEED_SCHEMA, MESSAGE_SCHEMA, REPORT_SCHEMA,
    read_alert_rules, read_feed, read_messages, read_report_history, read_table,
)

__all__ = [
    "ALERT_RULES_SCHEMA", "FEED_SCHEMA", "MESSAGE_SCHEMA", "REPORT_SCHEMA",
    "read_alert_rules", "read_feed", "read_messages", "read_report_history", "read_table",
]
