"""Live monitors on the topic stream: runs per five-minute window, playing
sessions, and reject counts per day.

Windows and sessions follow the change log of the live ball store, in which each event id counts
once, by its first arrival. Each micro-batch's updated groups are logged under their batch id; the
newest version of a group wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creaseline.operators.scan import ordered_scan
from creaseline.operators.store import make_folder, match_bucket, read_batches, write_batch
from creaseline.operators.validation import ACCEPTED, classify_messages
from creaseline.schemas import BALL_CHANGE
from creaseline.session import stream_settings
from creaseline.streaming.live import LiveTables, written_balls

WINDOW = "match_id string, window_start timestamp, window_end timestamp, runs long, wickets long, boundaries long, balls long, batch_id long"
SESSION = "match_id string, session_start timestamp, session_end timestamp, balls long, runs long, batch_id long"
REJECTS = "day date, stage string, reason string, records long, sample_partition int, sample_offset long, batch_id long"


def change_stream(spark: SparkSession, tables: LiveTables) -> DataFrame:
    return spark.readStream.schema(BALL_CHANGE).option("basePath", tables.changes).parquet(make_folder(spark, tables.changes))


def lateness_of_all(balls: DataFrame) -> int:
    """A lateness that no ball exceeds, now or in a later run: the time from 1970 to the newest ball."""
    return balls.agg(F.max(F.unix_millis("timestamp"))).first()[0] or 0


def start_windows(spark: SparkSession, tables: LiveTables, out_path: str, lateness_ms: int,
                  window: str = "5 minutes", trigger: dict | None = None,
                  partitions: int | None = None) -> StreamingQuery:
    """Runs, wickets, boundaries and balls per match in tumbling event-time windows.

    Window state is bounded by the event-time watermark (``lateness_ms``, which must cover the latest ball to count).
    """
    changes = change_stream(spark, tables).withWatermark("timestamp", f"{lateness_ms} milliseconds")
    count = lambda flag: F.sum(F.when(flag, F.col("change")).otherwise(0)).cast("long")
    agg = changes.groupBy("match_id", F.window("timestamp", window).alias("w")).agg(
        F.sum(F.col("runs") * F.col("change")).cast("long").alias("runs"), count(F.col("is_wicket")).alias("wickets"),
        count(F.col("is_boundary")).alias("boundaries"), F.sum("change").cast("long").alias("balls"))
    out = agg.select("match_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "runs", "wickets", "boundaries", "balls")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)

    with stream_settings(spark, partitions):
        return (out.writeStream.outputMode("update").foreachBatch(sink)
                .option("checkpointLocation", f"{out_path}_checkpoint").trigger(**(trigger or {"availableNow": True}))
                .start())


def latest_windows(spark: SparkSession, out_path: str) -> DataFrame:
    log = read_batches(spark, out_path, WINDOW)
    cols = ["window_end", "runs", "wickets", "boundaries", "balls"]
    latest = log.groupBy("match_id", "window_start").agg(F.max_by(F.struct(*cols), "batch_id").alias("d"))
    return latest.select("match_id", "window_start", *[F.col(f"d.{c}").alias(c) for c in cols]).filter(F.col("balls") > 0)


def sessions(balls: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Playing sessions per match: balls in event-time order, a new session
    after a gap longer than ``gap_seconds``. A skew-safe ordered scan, so a
    match with a huge number of balls is still split across tasks."""
    t = balls.select("match_id", "event_id", "runs", F.col("timestamp").alias("event_time"),
                     F.unix_micros("timestamp").alias("_us"))
    s = ordered_scan(t, ["match_id"], ["_us", "event_id"], previous=["_us"])
    s = s.withColumn("_new", (F.col("prev__us").isNull()
                              | (F.col("_us") - F.col("prev__us") > F.lit(gap_seconds * 1_000_000))).cast("int"))
    s = ordered_scan(s.drop("position", "prev__us"), ["match_id"], ["_us", "event_id"], sums=["_new"])
    return s.groupBy("match_id", "cum__new").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("balls"), F.sum("runs").cast("long").alias("runs")).drop("cum__new")


def start_sessions(spark: SparkSession, tables: LiveTables, out_path: str, gap_seconds: int = 1800,
                   trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Keep playing sessions per match current.

    A late ball can extend a session or join two, and a ball whose first arrival comes late can split one.
    So each batch of changes takes the matches it touches and forms their sessions anew from the ball
    store, of which it reads those matches' buckets only.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("match_id").distinct().persist()
        buckets = [r[0] for r in touched.select(match_bucket("match_id").alias("b")).distinct().collect()]
        if buckets:
            balls = written_balls(spark, tables, buckets=buckets).join(touched, "match_id", "left_semi")
            write_batch(sessions(balls, gap_seconds), out_path, batch_id)
        touched.unpersist()

    with stream_settings(spark, partitions):
        return (change_stream(spark, tables).writeStream.foreachBatch(sink)
                .option("checkpointLocation", f"{out_path}_checkpoint")
                .trigger(**(trigger or {"availableNow": True})).start())


def latest_sessions(spark: SparkSession, out_path: str) -> DataFrame:
    """Sessions of each match from the newest batch that recomputed the match."""
    log = read_batches(spark, out_path, SESSION)
    newest = log.groupBy("match_id").agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, ["match_id", "batch_id"]).select(
        "match_id", "session_start", "session_end", "balls", "runs")


def start_reject_monitor(spark: SparkSession, records: DataFrame, out_path: str,
                         trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Running reject counts per UTC day (broker time), stage and reason."""
    cls = classify_messages(records, keep=["partition", "offset", "timestamp"]).filter(F.col("reason") != ACCEPTED)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("broker_ts") / F.lit(86400)).cast("int"))
    counts = cls.groupBy(day.alias("day"), "stage", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.min(F.struct("partition", "offset")).alias("_first"))
    out = counts.select("day", "stage", "reason", "records", F.col("_first.partition").alias("sample_partition"),
                        F.col("_first.offset").alias("sample_offset"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)

    with stream_settings(spark, partitions):
        return (out.writeStream.outputMode("update").foreachBatch(sink)
                .option("checkpointLocation", f"{out_path}_checkpoint").trigger(**(trigger or {"availableNow": True}))
                .start())


def latest_reject_counts(spark: SparkSession, out_path: str) -> DataFrame:
    log = read_batches(spark, out_path, REJECTS)
    cols = ["records", "sample_partition", "sample_offset"]
    latest = log.groupBy("day", "stage", "reason").agg(F.max_by(F.struct(*cols), "batch_id").alias("d"))
    return latest.select("day", "stage", "reason", *[F.col(f"d.{c}").alias(c) for c in cols])
