"""The text commentary of each match, put together from the overlapping lists of polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.operators.scan import ordered_scan
from creaseline.plans import common
from creaseline.sources.feed import commentary_lines, scan_polls


def commentary_log(polls: DataFrame) -> DataFrame:
    """Every line once, numbered per match by time and text, with its ball and first poll.

    Lines of a match with equal time and text are one, taken from the earliest poll that shows it.
    """
    sighting = F.struct("polled_at", "poll_id", "pos", "event_id")
    lines = commentary_lines(scan_polls(polls)).groupBy("match_id", "said_ms", "text").agg(F.min(sighting).alias("first"))
    return ordered_scan(lines, ["match_id"], ["said_ms", "text"], materialize=True).select(
        "match_id", "position", F.timestamp_millis("said_ms").alias("said_at"), "text", "first.event_id",
        F.col("first.poll_id").alias("first_poll_id"))


def match_commentary_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete commentary of every polled match."""
    return commentary_log(common.polls(spark, tables_dir))
