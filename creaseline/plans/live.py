"""Streaming jobs run to completion over the landed tables.

Each function reads a landed table as a file stream (the same code takes a
Kafka stream), runs the job with an available-now trigger under a fresh
folder in the shared work root, and returns the job's final table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.plans import common
from creaseline.schemas import EVENT_FIELDS, FEED_POLL, MESSAGE
from creaseline.session import fresh_folder
from creaseline.sources import tables as T
from creaseline.streaming import corrections, monitors, producer
from creaseline.streaming.live import LiveTables, current_documents, start_feed_job, start_live_job, stored_balls, written_balls


def record_stream(spark: SparkSession, tables_dir: str, name: str = T.BALL_MESSAGES,
                  files_per_trigger: int = 1000) -> DataFrame:
    """A landed table of topic records (or polls) read as a file stream, be it one file or a folder of them."""
    schema = MESSAGE if name == T.BALL_MESSAGES else FEED_POLL
    # A pattern that only the table's own path matches: streams take folders and patterns, but no single file.
    path = T.table_path(tables_dir, name)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(f"{path[:-1]}[{path[-1]}]")


def _as_of_value(spark, tables_dir):
    return common.messages(spark, tables_dir).agg(F.max("timestamp")).first()[0]


def _run_live(spark, tables_dir, scope, documents=True):
    tables = LiveTables(fresh_folder(spark, f"live-{scope if documents else 'store'}"))
    q = start_live_job(spark, record_stream(spark, tables_dir), tables,
                       base_balls=common.stored_balls(spark, tables_dir), scope=scope,
                       as_of=_as_of_value(spark, tables_dir), documents=documents)
    q.awaitTermination()
    return tables


def stream_match_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job in cumulative scope; the final analytics collection."""
    tables = _run_live(spark, tables_dir, "cumulative")
    return current_documents(spark, tables, common.documents(spark, tables_dir))


def stream_match_analytics_batch_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job in parity mode: each document from its micro-batch only."""
    tables = _run_live(spark, tables_dir, "batch")
    return current_documents(spark, tables, common.documents(spark, tables_dir))


def stream_ball_store_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ball table after the topic stream is consumed."""
    tables = _run_live(spark, tables_dir, "cumulative", documents=False)
    return stored_balls(spark, tables, common.stored_balls(spark, tables_dir))


def _polling_span(spark: SparkSession, tables_dir: str) -> tuple[datetime, int]:
    """Time of the last poll, and the milliseconds since the first, by which any poll can be late."""
    last, span = common.polls(spark, tables_dir).agg(
        F.max("polled_at"), F.max(F.unix_millis("polled_at")) - F.min(F.unix_millis("polled_at"))).first()
    return last or datetime(1970, 1, 1), span or 0


def stream_commentary_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer as a stream; the published events after all polls are consumed."""
    root = fresh_folder(spark, "producer")
    last, lateness = _polling_span(spark, tables_dir)
    for q in producer.start_producer(spark, record_stream(spark, tables_dir, T.FEED_POLLS), root, lateness):
        q.awaitTermination()
    producer.declare_complete(spark, root, last, lateness)
    producer.publish(spark, record_stream(spark, tables_dir, T.FEED_POLLS), root, lateness).awaitTermination()
    return producer.published_events(spark, root).select("poll_id", "key", *EVENT_FIELDS)


def stream_feed_to_analytics(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The whole live path from landed polls; the final analytics collection.

    Documents are stamped with ``as_of``, by default the time of the last poll.
    """
    tables = LiveTables(fresh_folder(spark, "feed"))
    last, lateness = _polling_span(spark, tables_dir)
    for q in start_feed_job(spark, record_stream(spark, tables_dir, T.FEED_POLLS), tables, lateness,
                            base_balls=common.stored_balls(spark, tables_dir), as_of=as_of or last):
        q.awaitTermination()
    producer.declare_complete(spark, tables.root, last, lateness)
    producer.publish(spark, record_stream(spark, tables_dir, T.FEED_POLLS), tables.root, lateness).awaitTermination()
    return current_documents(spark, tables, common.documents(spark, tables_dir))


def _topic_balls(spark: SparkSession, tables_dir: str, purpose: str) -> LiveTables:
    """Store the topic's balls, without those stored before, for monitors to follow."""
    tables = LiveTables(fresh_folder(spark, purpose))
    start_live_job(spark, record_stream(spark, tables_dir), tables, base_balls=None, documents=False).awaitTermination()
    return tables


def stream_windowed_match_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, wickets, boundaries and balls per match in five-minute event-time windows."""
    tables = _topic_balls(spark, tables_dir, "windows")
    lateness = monitors.lateness_of_all(written_balls(spark, tables))
    monitors.start_windows(spark, tables, f"{tables.root}/windows", lateness).awaitTermination()
    return monitors.latest_windows(spark, f"{tables.root}/windows")


def stream_match_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playing sessions per match: spells separated by more than thirty minutes without a ball."""
    tables = _topic_balls(spark, tables_dir, "sessions")
    monitors.start_sessions(spark, tables, f"{tables.root}/sessions").awaitTermination()
    return monitors.latest_sessions(spark, f"{tables.root}/sessions")


def stream_corrected_innings_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Innings totals that follow corrected balls, from the change log of ball versions."""
    tables = corrections.CorrectionTables(fresh_folder(spark, "corrections"))
    corrections.start_corrections(spark, record_stream(spark, tables_dir), tables, common.stored_balls(spark, tables_dir)).awaitTermination()
    return corrections.corrected_totals(spark, tables)


def stream_reject_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected topic records per day, stage and reason."""
    root = fresh_folder(spark, "rejects")
    monitors.start_reject_monitor(spark, record_stream(spark, tables_dir), f"{root}/counts").awaitTermination()
    return monitors.latest_reject_counts(spark, f"{root}/counts")
