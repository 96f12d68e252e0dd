"""Store jobs: append new balls, rebuild or compact the ball table, upsert
analytics documents and list the cache keys a batch makes stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.operators.analytics import analytics_documents
from creaseline.operators.dedup import new_stored_rows
from creaseline.operators.store import (batch_root, cache_keys, clustered_for_lookup, current_version, merge_documents,
                                        read_current_batches, write_version)
from creaseline.plans import common
from creaseline.schemas import STORED_BALL, STORED_BALL_COLUMNS


def ball_event_store_append(spark: SparkSession, tables_dir: str, batch_id=None) -> DataFrame:
    """Rows to append to the stored ball table: accepted topic events whose
    event_id is not stored yet, first arrival of each. Batch id defaults to
    one more than the largest stored batch."""
    bid = batch_id if batch_id is not None else common.next_batch_id(spark, tables_dir)
    bid = bid if hasattr(bid, "alias") else F.lit(bid)
    return new_stored_rows(common.stored_balls(spark, tables_dir), common.messages(spark, tables_dir), bid)


def append_to(spark: SparkSession, tables_dir: str, table_root: str, batch_id: int) -> str:
    """Write the new balls as one batch of the table under ``table_root``.

    New are balls that neither the landed table nor any other batch under ``table_root`` holds. A
    rerun with the same batch id takes the place of the earlier run.
    """
    others = read_current_batches(spark, table_root, STORED_BALL, without=batch_id)
    stored = common.stored_balls(spark, tables_dir).select("event_id").unionByName(others.select("event_id"))
    new = new_stored_rows(stored, common.messages(spark, tables_dir), F.lit(batch_id))
    return write_version(spark, new, batch_root(table_root, batch_id))


def ball_store_backfill(spark: SparkSession, tables_dir: str, batch_id=None) -> DataFrame:
    """The whole ball table rebuilt from the stored table plus the retained topic."""
    stored = common.stored_balls(spark, tables_dir).select(*STORED_BALL_COLUMNS)
    return stored.unionByName(ball_event_store_append(spark, tables_dir, batch_id))


def backfill_to(spark: SparkSession, tables_dir: str, table_root: str, batch_id=None) -> str:
    """Write the rebuilt ball table as a new version under ``table_root`` and swap it in."""
    return write_version(spark, ball_store_backfill(spark, tables_dir, batch_id), table_root,
                         sort_by=["match_id", "innings", "over", "ball"])


def ball_store_compaction(spark: SparkSession, tables_dir: str, files: int | None = None) -> DataFrame:
    """The stored ball rows, unchanged, clustered by match, innings, over and ball."""
    return clustered_for_lookup(common.stored_balls(spark, tables_dir), files)


def compact_to(spark: SparkSession, tables_dir: str, table_root: str, files: int | None = None,
               by_bucket: bool = False) -> str:
    """Write the compacted ball table as a new version and swap it in.

    ``by_bucket`` lays it out in match-bucket folders, ready to serve as the
    live job's base table.
    """
    rows = common.stored_balls(spark, tables_dir).select(*STORED_BALL_COLUMNS)
    return write_version(spark, rows, table_root, sort_by=["match_id", "innings", "over", "ball"], files=files,
                         by_bucket=by_bucket)


def match_analytics_upsert(spark: SparkSession, tables_dir: str, as_of=None, batch_id=None) -> DataFrame:
    """The analytics collection after merging this batch's documents."""
    return _upserted(spark, tables_dir, common.documents(spark, tables_dir), as_of, batch_id)


def _upserted(spark: SparkSession, tables_dir: str, docs: DataFrame, as_of, batch_id) -> DataFrame:
    as_of = as_of if as_of is not None else common.newest_record_time(spark, tables_dir)
    if batch_id is None:
        batch_id = docs.select(F.coalesce(F.max("batch_id"), F.lit(-1)) + F.lit(1)).scalar()
    bid = batch_id if hasattr(batch_id, "alias") else F.lit(batch_id)
    fresh = analytics_documents(common.accepted(spark, tables_dir),
                                as_of if hasattr(as_of, "alias") else F.lit(as_of))
    fresh = fresh.withColumn("batch_id", bid.cast("long"))
    return merge_documents(docs, fresh)


def upsert_to(spark: SparkSession, tables_dir: str, table_root: str, as_of=None, batch_id=None) -> str:
    """Write the merged analytics collection as a new version and swap it in: one document per match.

    The batch is merged into the version that earlier runs left under ``table_root``, or into the landed
    collection in the first run.
    """
    current = current_version(spark, table_root)
    docs = spark.read.parquet(current) if current else common.documents(spark, tables_dir)
    return write_version(spark, _upserted(spark, tables_dir, docs, as_of, batch_id), table_root)


def cache_invalidation_feed(spark: SparkSession, tables_dir: str, batch_id=None) -> DataFrame:
    """Cache keys made stale by the batch of accepted topic events."""
    bid = batch_id if batch_id is not None else common.next_batch_id(spark, tables_dir)
    return cache_keys(common.accepted(spark, tables_dir), bid)


# Reference SQL (DuckDB) for compaction: the rows must come out exactly as stored.
BALL_STORE_COMPACTION_SQL = """
SELECT event_id, match_id, innings, "over", ball, batsman, bowler, runs, is_wicket, is_boundary, is_dot,
       delivery_type, "timestamp", batch_id
FROM ball_events
"""
