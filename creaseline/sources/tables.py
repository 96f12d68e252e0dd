"""Reading the landed tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_POLLS = "feed_polls"
BALL_MESSAGES = "ball_messages"
BALL_EVENTS = "ball_events"
ANALYTICS_DOCS = "analytics_docs"
MATCH_INFO = "match_info"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
