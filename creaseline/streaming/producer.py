"""The producer as a stream: landed polls in, ball-event records out.

A poll can land after later polls of its match, and whether an event repeats the one published
before it depends on their order. So each match holds its events as streaming state until the
watermark has passed them. Only then are they compared, in poll order, and published: what is on
the topic is final. ``declare_complete`` says that the feed has landed up to some time, which
publishes everything up to there without waiting for later polls.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from creaseline.operators.store import read_batches, write_batch
from creaseline.schemas import BALL_EVENT, EVENT_FIELDS, FEED_POLL
from creaseline.session import stream_settings
from creaseline.sources.feed import normalize_entries, range_reject, scan_polls
from creaseline.sources.topic import DEFAULT_TOPIC, write_records

# Ship this module's code with its tasks, so Python workers can run the state processor
# without the package installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EVENT = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BALL_EVENT.fields)
PUBLISHED = f"poll_id long, {EVENT}"
PUBLISHED_COLUMNS = ["poll_id", *EVENT_FIELDS]
MONTH_MS = 30 * 86_400_000


def candidate_events(polls: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Valid normalized events of usable polls, with the time of the poll.

    ``entries`` are the ``poll_entries`` of the polls, where a job has them already.
    """
    if entries is not None:
        valid = entries.filter(F.col("reason") == F.lit("ok"))
    else:
        events = normalize_entries(scan_polls(polls)).filter(F.col("reason") == F.lit("ok"))
        valid = events.filter(range_reject(events).isNull()).withColumnRenamed("_polled_at", "polled_at")
    return valid.select("poll_id", "polled_at", F.unix_micros("polled_at").alias("polled_us"), *EVENT_FIELDS)


class InPollOrder(StatefulProcessor):
    """Publishes a match's events in poll order, leaving out those that repeat the event before them.

    State is the list of events that the watermark hasn't passed, and the id published last. A match
    without polls for ``forget_ms`` is forgotten.
    """

    def __init__(self, forget_ms: int) -> None:
        self.forget_ms = forget_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", f"polled_us long, {PUBLISHED}")
        self.last = handle.getValueState("last", "event_id string, polled_ms long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        events = [(r.polled_us, r.poll_id, *(r[f] for f in EVENT_FIELDS)) for r in rows]
        self.waiting.appendList(events)
        self.handle.registerTimer(min(e[0] for e in events) // 1000)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs()
        events = sorted((tuple(e) for e in self.waiting.get()), key=lambda e: e[:2]) if self.waiting.exists() else []
        settled = [e for e in events if e[0] // 1000 <= watermark]
        last_id, last_ms = self.last.get() if self.last.exists() else (None, 0)
        for event in settled:
            if event[2] != last_id:
                yield Row(**dict(zip(PUBLISHED_COLUMNS, event[1:], strict=True)))
            last_id, last_ms = event[2], event[0] // 1000
        if settled:
            self.last.update((last_id, last_ms))
            left = events[len(settled):]
            if left:
                self.waiting.put(left)
                self.handle.registerTimer(left[0][0] // 1000)
            else:
                self.waiting.clear()
                self.handle.registerTimer(last_ms + self.forget_ms)
        elif not events and last_ms + self.forget_ms <= watermark:
            self.last.clear()

    def close(self) -> None:
        pass


def publish(spark: SparkSession, polls: DataFrame, root: str, lateness_ms: int, topic: str = DEFAULT_TOPIC,
            kafka: dict | None = None, forget_ms: int = MONTH_MS, trigger: dict | None = None,
            partitions: int | None = None) -> StreamingQuery:
    """Publish the events of a stream of polls, each once its place among its match's polls is settled.

    ``lateness_ms`` is how long after later polls a poll may still land; the topic lags by as much. Polls later
    than that publish nothing. Events are kept under ``root/published`` and, as records, under
    ``root/topic``. With ``kafka`` (options of Spark's Kafka writer), records also go to the brokers;
    a batch that runs again after a failure sends its records again, and consumers tell them by event_id.
    """
    from creaseline.plans.ingest import topic_records

    marks = spark.readStream.schema(FEED_POLL).parquet(_marks(spark, root))
    timed = polls.select(*FEED_POLL.fieldNames()).union(marks).withWatermark("polled_at", f"{lateness_ms} milliseconds")
    events = candidate_events(timed).groupBy("match_id").transformWithState(
        InPollOrder(forget_ms), PUBLISHED, "append", "eventTime")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/published", batch_id)
        records = topic_records(published_events(spark, root).filter(F.col("batch_id") == F.lit(batch_id)), topic)
        write_batch(records, f"{root}/topic", batch_id)
        if kafka is not None:
            write_records(records, fmt="kafka", options=kafka)

    with stream_settings(spark, partitions, keyed_state=True):
        return (events.writeStream.outputMode("append").foreachBatch(sink)
                .option("checkpointLocation", f"{root}/_checkpoint_publish").trigger(**(trigger or {"availableNow": True})).start())


def quarantine(spark: SparkSession, polls: DataFrame, root: str, trigger: dict | None = None,
               partitions: int | None = None) -> StreamingQuery:
    """Keep failed polls and rejected entries of a stream of polls under ``root/rejects``, with reasons."""
    from creaseline.plans.ingest import poll_rejects

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(poll_rejects(batch), f"{root}/rejects", batch_id)

    with stream_settings(spark, partitions):
        return (polls.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/_checkpoint_rejects")
                .trigger(**(trigger or {"availableNow": True})).start())


def start_producer(spark: SparkSession, polls: DataFrame, root: str, lateness_ms: int, **options) -> list[StreamingQuery]:
    """Start the producer over a stream of landed polls: the publisher and the quarantine."""
    shared = {k: v for k, v in options.items() if k in ("trigger", "partitions")}
    return [publish(spark, polls, root, lateness_ms, **options), quarantine(spark, polls, root, **shared)]


def _marks(spark: SparkSession, root: str) -> str:
    """Folder of the times up to which the feed is complete, made with an empty first file."""
    path = f"{root}/complete"
    write_batch(spark.createDataFrame([], FEED_POLL), path, 0)
    return f"{path}/*"


def declare_complete(spark: SparkSession, root: str, until: datetime, lateness_ms: int) -> None:
    """Say that all polls up to ``until`` have landed. The publisher's next batch publishes what it held back."""
    mark = (None, "", until + timedelta(milliseconds=lateness_ms + 1), None, None, None)
    write_batch(spark.createDataFrame([mark], FEED_POLL), f"{root}/complete", uuid.uuid4().int >> 66)


def published_events(spark: SparkSession, root: str) -> DataFrame:
    """All events on the topic, with the poll they came from and the batch that published them."""
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("poll_id", T.LongType()), *BALL_EVENT.fields, T.StructField("batch_id", T.LongType())])
    return read_batches(spark, f"{root}/published", schema).withColumn("key", F.col("match_id"))
