"""Ingest jobs: landed feed polls to ball events, and raw topic records to
checked, decoded events with their rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.operators.scan import ordered_scan
from creaseline.operators.store import batch_root, write_version
from creaseline.operators.validation import classify_messages, validate_event_schema as check_values
from creaseline.plans import common
from creaseline.sources.feed import normalize_entries, range_reject, scan_polls
from creaseline.sources.topic import DEFAULT_TOPIC, decode_values, encode_records

EVENT_COLUMNS = ["event_id", "match_id", "innings", "over", "ball", "batsman", "bowler", "runs",
                 "is_wicket", "is_boundary", "is_dot", "delivery_type", "timestamp"]


def commentary_payload_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every landed poll response and count its commentary entries."""
    return scan_polls(common.polls(spark, tables_dir)).drop("_payload")


def normalize_ball_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest commentary entry of each usable poll as a normalized ball
    event, or the reason it cannot be one."""
    return normalize_entries(scan_polls(common.polls(spark, tables_dir))).drop("_polled_at")


def published_events(polls: DataFrame) -> DataFrame:
    """The producer over landed polls: normalized, range-checked events with
    consecutive repeats per match dropped (A, A, B, A publishes A, B, A).

    Rejected events never publish and never move the last published id, so
    the last published id is always that of the previous valid event in
    poll order; the comparison is a skew-safe ordered scan per match.
    """
    events = normalize_entries(scan_polls(polls)).filter(F.col("reason") == F.lit("ok"))
    valid = events.filter(range_reject(events).isNull())
    scanned = ordered_scan(valid, ["match_id"], ["_polled_at", "poll_id"], previous=["event_id"], materialize=True)
    fresh = scanned.filter(F.col("prev_event_id").isNull() | (F.col("event_id") != F.col("prev_event_id")))
    return fresh.select("poll_id", F.col("match_id").alias("key"), *EVENT_COLUMNS)


def commentary_feed_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ball events the producer publishes from the landed polls, keyed by match."""
    return published_events(common.polls(spark, tables_dir))


def topic_records(published: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Published events as topic records: key = match id, value = JSON event."""
    event = F.struct(*EVENT_COLUMNS)
    return published.select(
        F.lit(topic).alias("topic"),
        F.encode(F.col("key"), "UTF-8").alias("key"),
        F.encode(F.to_json(event, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
    )


def poll_entries(polls: DataFrame) -> DataFrame:
    """Every poll once, with the event of its newest entry (reason ok) or the stage and reason of its reject.

    A poll that lists no entries has neither. Only rejects keep their raw text. Jobs that need both events and
    rejects persist this, so that each body is parsed once.
    """
    scanned = scan_polls(polls, keep=["poll_id", "match_id", "polled_at", "body"])
    entries = normalize_entries(scanned, carry=("match_id", "polled_at", "body", "outcome", "entry_count"), every_poll=True)
    failed = F.col("_outcome").isin("transport_error", "http_error", "malformed")
    listed = (F.col("_outcome") == F.lit("ok")) & (F.col("_entry_count") > 0)
    broken = range_reject(entries)
    stage = (F.when(failed, F.lit("fetch")).when(listed & (F.col("reason") != F.lit("ok")), F.lit("normalize"))
             .when(listed & broken.isNotNull(), F.lit("validate")))
    reason = F.when(failed, F.col("_outcome")).when(listed, F.coalesce(broken, F.col("reason")))
    return entries.select("poll_id", F.col("_match_id").alias("match_id"), F.col("_polled_at").alias("polled_at"), stage.alias("stage"),
                          reason.alias("reason"), F.when(stage.isNotNull(), F.col("_body")).alias("raw"),
                          *[c for c in EVENT_COLUMNS if c != "match_id"])


def poll_rejects(polls: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Failed polls (stage fetch) and uncoercible or out-of-range entries
    (stage normalize / validate), with match, reason and raw text.

    ``entries`` are the ``poll_entries`` of the polls, where a job has them already."""
    entries = poll_entries(polls) if entries is None else entries
    return entries.filter(F.col("stage").isNotNull()).select("match_id", "stage", "reason", "raw")


def publish_polls(spark: SparkSession, tables_dir: str, root: str, batch_id: int, topic: str = DEFAULT_TOPIC) -> None:
    """The producer over landed polls as one batch: records to ``root/topic``, rejects to ``root/rejects``.

    A rerun with the same batch id takes the place of the earlier run.
    """
    polls = common.polls(spark, tables_dir)
    write_version(spark, topic_records(published_events(polls), topic), batch_root(f"{root}/topic", batch_id))
    write_version(spark, poll_rejects(polls), batch_root(f"{root}/rejects", batch_id))


def quarantine_messages(spark: SparkSession, tables_dir: str, root: str, batch_id: int) -> None:
    """Write the topic's rejected records with stage, reason and raw text as one batch under ``root``."""
    rejects = ball_message_rejects(spark, tables_dir).filter(F.col("reason") != F.lit("ok"))
    write_version(spark, rejects, batch_root(root, batch_id))


def validate_event_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer's event check applied to every raw topic value.

    Values are parsed into Variants here (every key kept), which costs more
    than the typed decode, so a table landed in few splits is spread first.
    """
    from creaseline.sources.tables import BALL_MESSAGES, read_table
    return check_values(read_table(spark, tables_dir, BALL_MESSAGES))


def ball_event_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic record's value decoded into the 13 typed ball-event fields."""
    return decode_values(common.messages(spark, tables_dir)).drop("raw")


def ball_message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record with the stage and first rule it breaks ('ok' when accepted)."""
    return classify_messages(common.messages(spark, tables_dir), keep=["partition", "offset"]).select(
        "partition", "offset", "match_id", "stage", "reason", "raw")


def ball_event_publish(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Stored ball rows as topic records keyed by match, for replaying the table."""
    return encode_records(common.stored_balls(spark, tables_dir), topic)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected inputs of both ingest paths counted by source, stage and reason."""
    topic = (classify_messages(common.messages(spark, tables_dir), keep=["partition", "offset"])
             .filter(F.col("reason") != F.lit("ok"))
             .select(F.lit("topic").alias("source"), "stage", "reason"))
    polls = common.polls(spark, tables_dir)
    scanned = scan_polls(polls)
    fetch = scanned.filter(F.col("outcome").isin("transport_error", "http_error", "malformed")).select(
        F.lit("poll").alias("source"), F.lit("fetch").alias("stage"), F.col("outcome").alias("reason"))
    normalize = normalize_entries(scanned).filter(F.col("reason") != F.lit("ok")).select(
        F.lit("poll").alias("source"), F.lit("normalize").alias("stage"), "reason")
    return (topic.unionByName(fetch).unionByName(normalize)
            .groupBy("source", "stage", "reason").agg(F.count(F.lit(1)).alias("records")))
