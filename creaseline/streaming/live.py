"""The live job: topic records in; rejects quarantined, new balls stored
once, one current analytics document per match, stale cache keys listed.

A ball's first arrival on the topic counts, whichever batch it comes in: a
batch that brings an earlier copy of a stored ball stores that copy too, and
readers take the earliest. Rows of the base table are never replaced.

Every sink is committed per micro-batch into its own ``batch_id=N`` folder,
once: a batch replayed after a failure finds its folder committed and adds
nothing.
The ball store anti-joins only against batches below N (and the base table),
so a replay never mistakes its own rows for earlier ones.

What each batch changes in the ball store goes to a change log: +1 for a ball that comes to
count, -1 for the copy it replaces. Other live views follow the log instead of reading the store again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creaseline.operators.analytics import analytics_documents
from creaseline.operators.dedup import ARRIVAL_ORDER, as_stored_rows, first_arrivals
from creaseline.operators.store import MATCH_BUCKETS, cache_keys, match_bucket, read_batches, write_batch
from creaseline.operators.validation import ACCEPTED, classify_messages, with_raw_rejects
from creaseline.schemas import BALL_CHANGE_COLUMNS, DOCUMENT, EVENT_FIELDS, LIVE_BALL, STORED_BALL_COLUMNS
from creaseline.session import batch_settings, batch_tasks, stream_settings
from creaseline.streaming.producer import candidate_events, publish


@dataclass
class LiveTables:
    """Where the live job keeps its tables, all under one root folder."""
    root: str

    @property
    def balls(self) -> str:
        return f"{self.root}/ball_events"

    @property
    def changes(self) -> str:
        return f"{self.root}/ball_changes"

    @property
    def documents(self) -> str:
        return f"{self.root}/analytics_log"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def cache_keys(self) -> str:
        return f"{self.root}/cache_keys"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def written_balls(spark: SparkSession, tables: LiveTables, below_batch: int | None = None,
                  buckets: list[int] | None = None) -> DataFrame:
    """The balls this job has stored, each with its earliest arrival."""
    written = read_batches(spark, tables.balls, LIVE_BALL)
    if buckets is not None:
        written = written.filter(F.col("bucket").isin(buckets))
    if below_batch is not None:
        written = written.filter(F.col("batch_id") < F.lit(below_batch))
    return first_arrivals(written)


def write_changes(spark: SparkSession, tables: LiveTables, batch_id: int, buckets: list[int]) -> None:
    """Log what a stored batch changed: its balls count from now on, and earlier copies of them no longer do."""
    new = read_batches(spark, tables.balls, LIVE_BALL).filter(F.col("batch_id") == F.lit(batch_id))
    old = written_balls(spark, tables, below_batch=batch_id, buckets=buckets).join(new.select("event_id"), "event_id", "left_semi")
    signed = [x.withColumn("change", F.lit(by)).select(*BALL_CHANGE_COLUMNS) for x, by in ((new, 1), (old, -1))]
    write_batch(signed[0].unionByName(signed[1]), tables.changes, batch_id)


def stored_balls(spark: SparkSession, tables: LiveTables, base: DataFrame | None,
                 below_batch: int | None = None, buckets: list[int] | None = None) -> DataFrame:
    """The base ball table plus every batch this job has stored.

    ``below_batch`` keeps only earlier batches; ``buckets`` keeps only the
    match buckets given, which prunes the job's store to those folders.
    """
    parts = []
    if base is not None:
        b = base
        if buckets is not None:
            # A base table laid out by bucket (see compaction) is pruned to the
            # touched folders; any other layout is filtered row by row.
            b = b.filter((F.col("bucket") if "bucket" in base.columns else match_bucket("match_id")).isin(buckets))
        parts.append(b.select(*STORED_BALL_COLUMNS))
    parts.append(written_balls(spark, tables, below_batch, buckets).select(*STORED_BALL_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables: LiveTables,
                  base_balls: DataFrame | None, scope: str, as_of, target: int, overs: int,
                  documents: bool = True) -> None:
    """One micro-batch of topic records: rejects to quarantine, the rest to the ball store and documents."""
    classified = with_raw_rejects(classify_messages(batch, keep=["partition", "offset", "timestamp"])).persist()
    try:
        if classified.isEmpty():
            return
        write_batch(classified.filter(F.col("reason") != F.lit(ACCEPTED))
                    .select("partition", "offset", "match_id", "stage", "reason", "raw"), tables.rejects, batch_id)
        store_events(spark, classified.filter(F.col("reason") == F.lit(ACCEPTED)), batch_id, tables, base_balls,
                     scope, as_of, target, overs, documents)
    finally:
        classified.unpersist()


def store_events(spark: SparkSession, accepted: DataFrame, batch_id: int, tables: LiveTables,
                 base_balls: DataFrame | None, scope: str = "cumulative", as_of=None, target: int = 180, overs: int = 20,
                 documents: bool = True) -> None:
    """Store the new balls of a batch of accepted events, and renew the documents of the matches it touches."""
    touched = accepted.select("match_id").distinct()
    # At most MATCH_BUCKETS small integers reach the driver; they prune the
    # store to the folders that can hold this batch's matches.
    buckets = [r[0] for r in accepted.select(match_bucket("match_id").alias("b")).distinct().collect()]
    # History narrowed to the batch's matches: event ids embed the match.
    fresh = first_arrivals(accepted)
    if base_balls is not None:
        fresh = fresh.join(base_balls.join(touched, "match_id", "left_semi").select("event_id"), "event_id", "left_anti")
    earlier = written_balls(spark, tables, below_batch=batch_id, buckets=buckets).select(
        "event_id", F.struct(*ARRIVAL_ORDER).alias("_stored"))
    fresh = (fresh.join(earlier, "event_id", "left")
             .filter(F.col("_stored").isNull() | (F.struct(*ARRIVAL_ORDER) < F.col("_stored"))).drop("_stored"))
    # Few files per touched bucket: the batch's new rows are shuffled by bucket, and only large buckets are split.
    new_rows = as_stored_rows(fresh, batch_id, tuple(ARRIVAL_ORDER)).withColumn("bucket", match_bucket("match_id"))
    write_batch(new_rows.hint("rebalance", "bucket"), tables.balls, batch_id, partition_by=["bucket"])
    write_changes(spark, tables, batch_id, buckets)
    if documents:
        # Without a fixed as_of, documents carry the time the batch ran.
        stamp = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
        if scope == "batch":
            docs = analytics_documents(accepted, stamp, target=target, overs=overs)
        else:
            to_date = (stored_balls(spark, tables, base_balls, below_batch=batch_id + 1, buckets=buckets)
                       .join(touched, "match_id", "left_semi"))
            docs = analytics_documents(to_date, stamp, target=target, overs=overs)
        write_batch(docs, tables.documents, batch_id)
        write_batch(cache_keys(accepted, batch_id).drop("batch_id"), tables.cache_keys, batch_id)


def start_live_job(spark: SparkSession, records: DataFrame, tables: LiveTables,
                   base_balls: DataFrame | None = None, scope: str = "cumulative", as_of=None,
                   target: int = 180, overs: int = 20, documents: bool = True,
                   trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start the live job on a stream of topic records (Kafka or files).

    ``scope='cumulative'`` computes each touched match's document over its
    balls to date; ``scope='batch'`` over the current micro-batch only,
    repeats included, as a parity mode.
    """
    if scope not in ("cumulative", "batch"):
        raise ValueError("scope must be 'cumulative' or 'batch'")

    tasks = batch_tasks(spark, partitions)

    def run(batch: DataFrame, batch_id: int) -> None:
        with batch_settings(batch, tasks):
            process_batch(spark, batch, batch_id, tables, base_balls, scope, as_of, target, overs, documents)

    writer = records.writeStream.foreachBatch(run).option("checkpointLocation", tables.checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    with stream_settings(spark, partitions):
        return writer.start()


def current_documents(spark: SparkSession, tables: LiveTables, base_documents: DataFrame | None) -> DataFrame:
    """One document per match: the newest this job wrote, else the stored one."""
    cols = ["match_id", "pressure_index", "win_probability", "current_run_rate", "required_run_rate",
            "momentum_state", "projected_score", "commentary", "last_updated"]
    out = read_batches(spark, tables.documents, DOCUMENT).select(*cols, F.lit(1).alias("_src"), F.col("batch_id").alias("_b"))
    if base_documents is not None:
        out = base_documents.select(*cols, F.lit(0).alias("_src"), F.col("batch_id").alias("_b")).unionByName(out)
    latest = out.groupBy("match_id").agg(F.max_by(F.struct(*cols[1:]), F.struct("_src", "_b")).alias("_d"))
    return latest.select("match_id", *[F.col(f"_d.{c}").alias(c) for c in cols[1:]])


def start_feed_job(spark: SparkSession, polls: DataFrame, tables: LiveTables, lateness_ms: int,
                   base_balls: DataFrame | None = None, as_of=None, target: int = 180, overs: int = 20,
                   trigger: dict | None = None, partitions: int | None = None, **publishing) -> list[StreamingQuery]:
    """The whole live path from a stream of landed polls: topic records, stored balls and documents.

    The first query publishes events once their order is settled. The second keeps failed polls and rejected
    entries, stores balls and renews documents at once: a match's balls are the first poll's version of each event,
    which is always among the published ones, so they need no order between events and no
    poll is too late for them.
    """
    from creaseline.plans.ingest import poll_entries, poll_rejects

    tasks = batch_tasks(spark, partitions)

    def run(batch: DataFrame, batch_id: int) -> None:
        with batch_settings(batch, tasks):
            entries = poll_entries(batch).persist()
            write_batch(poll_rejects(batch, entries), tables.rejects, batch_id)
            events = candidate_events(batch, entries).select(*EVENT_FIELDS, F.col("polled_at").alias("broker_ts"), F.lit(0).alias("partition"),
                                                             F.col("poll_id").alias("offset"))
            if not events.isEmpty():
                store_events(spark, events, batch_id, tables, base_balls, as_of=as_of, target=target, overs=overs)
            entries.unpersist()

    published = publish(spark, polls, tables.root, lateness_ms, trigger=trigger, partitions=partitions, **publishing)
    with stream_settings(spark, partitions):
        stored = (polls.writeStream.foreachBatch(run).option("checkpointLocation", tables.checkpoint)
                  .trigger(**(trigger or {"availableNow": True})).start())
    return [published, stored]
