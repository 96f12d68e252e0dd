"""Stored tables laid out in buckets of their key, so that jobs join new rows to them without moving what is stored."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creaseline.operators.dedup import as_stored_rows, first_arrivals
from creaseline.operators.store import merge_documents
from creaseline.operators.validation import accepted_events
from creaseline.schemas import DOCUMENT, STORED_BALL


@dataclass(frozen=True)
class BucketedTable:
    """A table of the session's catalog over files at ``path``.

    The number of buckets is fixed for the table's life. Choose at least the number of shuffle partitions
    that jobs run with; below that, Spark may move the stored rows after all, to gain tasks.
    """
    name: str
    path: str
    schema: T.StructType
    key: str
    buckets: int

    def open(self, spark: SparkSession) -> DataFrame:
        """The table's rows. Names the table in the catalog if it isn't there yet."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        path = self.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{path}'")
        return spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        """Add rows, each to its bucket. Rows show up all at once, when the write is complete."""
        self.open(rows.sparkSession)
        by_bucket = rows.select(*self.schema.fieldNames()).repartition(self.buckets, self.key)
        by_bucket.write.insertInto(self.name)


def ball_table(name: str, path: str, buckets: int = 1024) -> BucketedTable:
    return BucketedTable(name, path, STORED_BALL, "event_id", buckets)


def document_table(name: str, path: str, buckets: int = 1024) -> BucketedTable:
    return BucketedTable(name, path, DOCUMENT, "match_id", buckets)


def unstored_balls(spark: SparkSession, table: BucketedTable, messages: DataFrame, batch_id: int) -> DataFrame:
    """First arrivals of accepted topic events that the table doesn't hold."""
    fresh = first_arrivals(accepted_events(messages))
    return as_stored_rows(fresh.join(table.open(spark).select("event_id"), "event_id", "left_anti"), batch_id)


def append_new_balls(spark: SparkSession, table: BucketedTable, messages: DataFrame, batch_id: int) -> None:
    """Store the topic's new balls. Running again, also with another batch id, adds nothing."""
    table.append(unstored_balls(spark, table, messages, batch_id))


def upsert_documents(spark: SparkSession, current: BucketedTable, fresh: DataFrame, new: BucketedTable) -> None:
    """Write the next version of a document table: ``current`` with ``fresh`` merged in."""
    new.append(merge_documents(current.open(spark), fresh))
