"""Live innings totals that follow corrections.

A ball can be republished with another outcome. Its version with the latest event time counts, however
late it arrives. Each micro-batch compares its versions with those kept and logs what changes: +1 for
a version that comes to count, -1 for the one it replaces. Summing the log gives the totals, and any other
view that can add and subtract can follow it too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creaseline.operators.store import MATCH_BUCKETS, match_bucket, read_batches, write_batch
from creaseline.operators.validation import ACCEPTED, classify_messages, with_raw_rejects
from creaseline.session import batch_settings, batch_tasks, stream_settings

OUTCOME = ["runs", "is_wicket", "is_dot", "is_boundary"]
#: A version sorts by event time; at equal times messages come after the stored row, in order of arrival.
VERSION = ("struct<event_ms: bigint, is_message: boolean, broker_ts: timestamp, partition: int, offset: bigint, match_id: string, innings: int, "
           "runs: int, is_wicket: boolean, is_dot: boolean, is_boundary: boolean>")
CHANGE = (f"event_id string, match_id string, innings int, runs int, is_wicket boolean, is_dot boolean, is_boundary boolean, corrected boolean, "
          f"change int, earliest {VERSION}, latest {VERSION}, bucket int, batch_id long")
#: Batch in which the balls stored before the job began enter the log.
FIRST = -1


@dataclass
class CorrectionTables:
    """Where the job keeps its log, all under one root folder."""
    root: str

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"


def _versions(balls: DataFrame, event_ms: Column, is_message: bool) -> DataFrame:
    """(event_id, earliest, latest) version of each ball; hot ids are cut to one row per task before they move."""
    arrival = [F.col(c) if is_message else F.lit(None).alias(c) for c in ("broker_ts", "partition", "offset")]
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in OUTCOME[1:]]
    version = F.struct(event_ms.alias("event_ms"), F.lit(is_message).alias("is_message"), *arrival, "match_id", "innings", "runs", *flags).cast(VERSION)
    return balls.groupBy("event_id").agg(F.min(version).alias("earliest"), F.max(version).alias("latest"))


def _signed(versions: DataFrame) -> DataFrame:
    """Log rows for versions that come to count (change 1) or are replaced (-1)."""
    outcome = lambda version: F.struct(*[F.col(f"{version}.{c}") for c in OUTCOME])
    return versions.select("event_id", "latest.match_id", "latest.innings", *[f"latest.{c}" for c in OUTCOME],
                           (~outcome("earliest").eqNullSafe(outcome("latest"))).alias("corrected"), "change",
                           "earliest", "latest", match_bucket("event_id").alias("bucket"))


def counting_versions(spark: SparkSession, tables: CorrectionTables, below_batch: int, buckets: list[int]) -> DataFrame:
    """Versions of known balls as the log stood before a batch, in the given buckets of event ids."""
    log = read_batches(spark, tables.changes, CHANGE).filter(F.col("bucket").isin(buckets) & (F.col("batch_id") < below_batch) & (F.col("change") == 1))
    return log.groupBy("event_id").agg(F.max_by(F.struct("earliest", "latest"), "batch_id").alias("known"))


def changes_by(seen: DataFrame, counting: DataFrame) -> DataFrame:
    """Log rows of the balls that newly seen versions change, from one join with the versions that counted so far."""
    merged = seen.join(counting, "event_id", "left").select(
        "event_id", "known", F.least("earliest", "known.earliest").alias("earliest"), F.greatest("latest", "known.latest").alias("latest"))
    changed = merged.filter(F.col("known").isNull() | (F.col("earliest") != F.col("known.earliest")) | (F.col("latest") != F.col("known.latest")))
    # A changed ball gives one row for what counts now and, if it was known, one for what no longer does.
    signs = F.when(F.col("known").isNull(), F.array(F.lit(1))).otherwise(F.array(F.lit(1), F.lit(-1)))
    pick = lambda version: F.when(F.col("change") == 1, F.col(version)).otherwise(F.col(f"known.{version}")).alias(version)
    return _signed(changed.withColumn("change", F.explode(signs)).select("event_id", "change", pick("earliest"), pick("latest")))


def follow_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables: CorrectionTables) -> None:
    """Log what one micro-batch of topic records changes."""
    classified = with_raw_rejects(classify_messages(batch)).persist()
    write_batch(classified.filter(F.col("reason") != F.lit(ACCEPTED)).select("partition", "offset", "match_id", "stage", "reason", "raw"),
                tables.rejects, batch_id)
    seen = _versions(classified.filter(F.col("reason") == F.lit(ACCEPTED)), F.col("timestamp"), True).persist()
    # At most MATCH_BUCKETS small integers, which prune the log to the folders that can hold these balls.
    buckets = [r[0] for r in seen.select(match_bucket("event_id")).distinct().limit(MATCH_BUCKETS).collect()]
    log = changes_by(seen, counting_versions(spark, tables, batch_id, buckets))
    write_batch(log.hint("rebalance", "bucket"), tables.changes, batch_id, partition_by=["bucket"])
    seen.unpersist()
    classified.unpersist()


def start_corrections(spark: SparkSession, records: DataFrame, tables: CorrectionTables, base_balls: DataFrame | None = None,
                      trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start the change log on a stream of topic records. The first start enters the balls stored so far."""
    if base_balls is not None:
        stored = _signed(_versions(base_balls, F.unix_millis("timestamp"), False).withColumn("change", F.lit(1)))
        write_batch(stored.hint("rebalance", "bucket"), tables.changes, FIRST, partition_by=["bucket"])

    tasks = batch_tasks(spark, partitions)

    def run(batch: DataFrame, batch_id: int) -> None:
        with batch_settings(batch, tasks):
            follow_batch(spark, batch, batch_id, tables)

    with stream_settings(spark, partitions):
        return (records.writeStream.foreachBatch(run).option("checkpointLocation", f"{tables.root}/_checkpoint")
                .trigger(**(trigger or {"availableNow": True})).start())


def corrected_totals(spark: SparkSession, tables: CorrectionTables) -> DataFrame:
    """The log added up: totals per match and innings, and how many balls were corrected."""
    log = read_batches(spark, tables.changes, CHANGE)
    count = lambda flag: F.sum(F.when(F.col(flag), F.col("change")).otherwise(0)).cast("long")
    return log.groupBy("match_id", "innings").agg(
        F.sum(F.col("runs").cast("long") * F.col("change")).alias("runs"), count("is_wicket").alias("wickets"), count("is_dot").alias("dots"),
        count("is_boundary").alias("boundaries"), F.sum("change").cast("long").alias("balls"), count("corrected").alias("corrected")).filter("balls > 0")
