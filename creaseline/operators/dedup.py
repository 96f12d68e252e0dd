"""Exactly-once views of the ball stream.

A ball can reach the topic many times: producer retries, restarts,
corrections and late republishing. The first arrival of an event_id wins
(earliest broker time, then partition, then offset) and a row already in
the stored ball table always wins over any topic copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.operators.validation import accepted_events
from creaseline.schemas import EVENT_FIELDS, STORED_BALL_COLUMNS

ARRIVAL_ORDER = ["broker_ts", "partition", "offset"]


def as_stored_rows(events: DataFrame, batch_id=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape decoded events as stored ball rows: null flags become false and
    the epoch-millisecond timestamp becomes a UTC timestamp. Columns in
    ``keep`` stay as they are."""
    cols = []
    for f in EVENT_FIELDS:
        if f in ("is_wicket", "is_boundary", "is_dot"):
            cols.append(F.coalesce(F.col(f), F.lit(False)).alias(f))
        elif f == "timestamp":
            cols.append(F.timestamp_millis(F.col("timestamp")).alias("timestamp"))
        else:
            cols.append(F.col(f))
    bid = batch_id if batch_id is not None else F.lit(None)
    bid = bid if not isinstance(bid, (int,)) else F.lit(bid)
    return events.select(*cols, bid.cast("long").alias("batch_id"), *keep)


def first_arrivals(accepted: DataFrame) -> DataFrame:
    """One row per event_id: its first arrival on the topic.

    Written as ``row_number() = 1`` so Spark inserts a partial window group
    limit before the shuffle: a hot event_id is cut to one row per map task
    before it moves.
    """
    w = Window.partitionBy("event_id").orderBy(*[F.col(c).asc_nulls_last() for c in ARRIVAL_ORDER])
    return (accepted.withColumn("_arrival", F.row_number().over(w))
            .filter(F.col("_arrival") == 1).drop("_arrival"))


def unstored_first_arrivals(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """First arrivals whose event_id the stored table does not hold.

    Only the stored event_id column is shuffled for the anti join; stored
    rows themselves do not move.
    """
    return first_arrivals(accepted).join(stored.select("event_id"), "event_id", "left_anti")


def new_stored_rows(stored: DataFrame, messages: DataFrame, batch_id) -> DataFrame:
    """Rows to append to the stored ball table for one batch of topic records."""
    return as_stored_rows(unstored_first_arrivals(stored, accepted_events(messages)), batch_id)


def balls_to_date(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Every ball known so far, each event_id once: the stored table plus the
    first arrival of every accepted topic event it does not hold yet."""
    return stored.select(*STORED_BALL_COLUMNS).unionByName(
        new_stored_rows(stored, messages, None))
