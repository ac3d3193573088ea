"""Helpers for creating Spark sessions configured differently from the shared session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Force large-table code paths on small inputs, and use a time zone with daylight saving time.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.tallyhouse.hotKeyRows": "10",
    "spark.sql.session.timeZone": "Europe/Zurich",
}


def create_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a session that shares the SparkContext but has its own temp views and config."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
