"""Shared inputs of the jobs: the landed tables and the balls-to-date view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.functions.names import PLACEHOLDER_NAMES
from creaseline.operators.dedup import balls_to_date
from creaseline.operators.validation import accepted_events
from creaseline.session import work_root
from creaseline.sources import tables as T

FALLBACK_MATCH = "mock-live-0"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.BALL_MESSAGES)


def stored_balls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.BALL_EVENTS)


def polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.FEED_POLLS)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.ANALYTICS_DOCS)


def match_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.MATCH_INFO)


def accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_events(messages(spark, tables_dir))


def balls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balls to date: stored balls plus unstored first arrivals from the topic."""
    return balls_to_date(stored_balls(spark, tables_dir), messages(spark, tables_dir))


def real_balls(balls: DataFrame, fallback_match: str = FALLBACK_MATCH) -> DataFrame:
    """Balls whose batter and bowler are both known, without the fallback match."""
    return balls.filter((F.col("match_id") != F.lit(fallback_match)) & ~F.col("batsman").isin(*PLACEHOLDER_NAMES)
                        & ~F.col("bowler").isin(*PLACEHOLDER_NAMES))


def balls_for_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balls to date, checkpointed for jobs that read them more than once.

    Each read of the lazy view re-parses every topic value, and differently
    pruned reads cannot share an exchange; the checkpoint (in the shared
    checkpoint folder) parses once and cuts the lineage for the reads after.
    """
    work_root(spark)
    return balls(spark, tables_dir).checkpoint(eager=True)


def newest_record_time(spark: SparkSession, tables_dir: str) -> Column:
    """Broker time of the newest topic record, as a scalar subquery.

    Used as the default ``as_of`` so that repeated runs over the same tables
    stamp the same time.
    """
    return messages(spark, tables_dir).select(F.max("timestamp")).scalar()


def next_batch_id(spark: SparkSession, tables_dir: str) -> Column:
    """One more than the largest batch id in the stored ball table."""
    return stored_balls(spark, tables_dir).select(
        F.coalesce(F.max("batch_id"), F.lit(-1)) + F.lit(1)).scalar()
