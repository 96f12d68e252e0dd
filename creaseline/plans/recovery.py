"""Balls that the live path lost: bowled between two polls, or rejected for wrongly typed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.functions.json_text import enclosed, is_number, last_key_wins, whole_value
from creaseline.operators.dedup import as_stored_rows, first_arrivals
from creaseline.operators.store import batch_root, read_current_batches, write_version
from creaseline.operators.validation import ACCEPTED, classify_messages, reject_reason
from creaseline.plans import common
from creaseline.plans.ingest import topic_records
from creaseline.schemas import BALL_EVENT, EVENT_FIELDS, STORED_BALL
from creaseline.sources.feed import normalize_every_entry, range_reject, scan_polls
from creaseline.sources.topic import DEFAULT_TOPIC, once

_WHOLE = r"^\s*([+-]?[0-9]+)(\.0*)?\s*$"
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"


def missed_balls(polls: DataFrame, known: DataFrame) -> DataFrame:
    """Balls that only older entries of the polls' lists show, each by its first sighting.

    An event that some poll has as its newest entry is published by the producer; ``known`` holds the ids of others to leave out.
    """
    events = normalize_every_entry(scan_polls(polls)).filter(F.col("reason") == F.lit("ok"))
    valid = events.filter(range_reject(events).isNull())
    sighting = F.struct("_polled_at", "poll_id", "_position", *EVENT_FIELDS)
    seen = valid.groupBy("event_id").agg(F.min(F.when(F.col("_names_a_ball"), sighting)).alias("first"),
                                         F.max(F.col("_position") == 0).alias("published"))
    missed = seen.filter(~F.col("published") & F.col("first").isNotNull()).select("first.*")
    return missed.join(known.select("event_id"), "event_id", "left_anti").select("poll_id", *EVENT_FIELDS)


def missed_ball_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balls bowled between two polls, from the older entries of the responses."""
    known = common.stored_balls(spark, tables_dir).select("event_id").unionByName(common.accepted(spark, tables_dir).select("event_id"))
    return missed_balls(common.polls(spark, tables_dir), known)


def publish_missed_balls(spark: SparkSession, tables_dir: str, root: str, batch_id: int, topic: str = DEFAULT_TOPIC) -> str:
    """Write the recovered balls as topic records, as one batch under ``root``. A rerun takes the place of the earlier run."""
    missed = missed_ball_recovery(spark, tables_dir).withColumn("key", F.col("match_id"))
    return write_version(spark, topic_records(missed, topic), batch_root(root, batch_id))


def _mended(field: str, kind: str) -> Column:
    """A field's value where only its type is wrong: numbers and flags written as text, whole numbers written with a fraction."""
    value = F.variant_get("_value", f"$['{field}']", "variant")
    written, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    number = F.try_variant_get(value, "$", "double")
    if kind == "boolean":
        return F.when((written == "STRING") & F.lower(text).isin("true", "false"), F.lower(text) == "true")
    if kind == "double":
        read = F.when(is_number(written), number).when((written == "STRING") & text.rlike(_DECIMAL), F.trim(F.regexp_replace(text, r"\s", "")).try_cast("double"))
        return F.when(F.abs(read) < float("inf"), read)
    # Numbers with an exponent are doubles; all others are compared as they are written.
    exact = F.when(text.rlike(_WHOLE), F.regexp_extract(text, _WHOLE, 1).try_cast(kind))
    return (F.when(written == "DOUBLE", F.when(number == F.floor(number), number.try_cast("decimal(38,0)").try_cast(kind)))
            .when(is_number(written) | (written == "STRING"), exact))


def mended_records(messages: DataFrame) -> DataFrame:
    """Rejected topic records whose values are JSON objects, read again with types mended.

    ``was_reason`` is why they were rejected and ``reason`` what is still wrong, or 'ok'.
    """
    last_key_wins(messages.sparkSession)
    rejected = classify_messages(messages).filter(F.col("reason") != F.lit(ACCEPTED)).withColumnRenamed("reason", "was_reason").drop("stage")
    parsed = rejected.select("*", once(F.try_parse_json(enclosed(F.col("raw"))).alias("_parsed")))
    objects = (parsed.select("*", once(whole_value(F.col("_parsed"), F.col("raw")).alias("_value"))).drop("_parsed")
               .filter(F.schema_of_variant("_value").startswith("OBJECT")))
    fixed = {f.name: F.coalesce(f.name, _mended(f.name, f.dataType.simpleString())) for f in BALL_EVENT.fields if f.dataType.simpleString() != "string"}
    return reject_reason(objects.withColumns(fixed).drop("_value"))


def recoverable_balls(messages: DataFrame, known: DataFrame) -> DataFrame:
    """Stored rows of mended events that ``known`` doesn't hold, each by its first mended arrival."""
    mended = first_arrivals(mended_records(messages).filter(F.col("reason") == F.lit(ACCEPTED)))
    return as_stored_rows(mended.join(known.select("event_id"), "event_id", "left_anti"), keep=("was_reason",)).drop("batch_id")


def rejected_event_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balls missing from the store whose records were rejected for wrong types only."""
    known = common.stored_balls(spark, tables_dir).select("event_id").unionByName(common.accepted(spark, tables_dir).select("event_id"))
    return recoverable_balls(common.messages(spark, tables_dir), known)


def recover_rejected(spark: SparkSession, tables_dir: str, table_root: str, quarantine_root: str, batch_id: int) -> None:
    """Add the recovered balls to the ball table as one batch, and say of each rejected record what became of it.

    ``state`` is 'mended' where the record's ball is in the table now, by this record or another, and else
    'beyond repair', with the reason that remains. A rerun takes the place of the earlier run.
    """
    others = read_current_batches(spark, table_root, STORED_BALL, without=batch_id).select("event_id")
    known = (common.stored_balls(spark, tables_dir).select("event_id").unionByName(common.accepted(spark, tables_dir).select("event_id"))
             .unionByName(others))
    messages = common.messages(spark, tables_dir)
    balls = recoverable_balls(messages, known).drop("was_reason").withColumn("batch_id", F.lit(batch_id).cast("long"))
    write_version(spark, balls, batch_root(table_root, batch_id))
    read_again = mended_records(messages).select("partition", "offset", "broker_ts", "raw", "was_reason", "reason")
    # Values that are no JSON objects can't be read again; they keep their reason.
    rest = classify_messages(messages).filter(F.col("reason") != F.lit(ACCEPTED)).select("partition", "offset", "broker_ts", "raw", F.col("reason").alias("was_reason"))
    rest = rest.join(read_again.select("partition", "offset").distinct(), ["partition", "offset"], "left_anti").withColumn("reason", F.col("was_reason"))
    state = F.when(F.col("reason") == F.lit(ACCEPTED), F.lit("mended")).otherwise(F.lit("beyond repair"))
    write_version(spark, read_again.unionByName(rest).withColumn("state", state), batch_root(quarantine_root, batch_id))
