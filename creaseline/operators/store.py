"""Idempotent writes of the stored ball table and the analytics collection.

Each micro-batch commits its own ``batch_id=N`` folder exactly once (staged,
then renamed into place), so a replayed batch adds no copies. Tables that are
rebuilt (backfill, compaction) are written to a new versioned folder first
and become current when a newer pointer file names them. Nothing is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.schemas import STORED_BALL_COLUMNS

CURRENT_POINTER = "_current"


MATCH_BUCKETS = 256


def match_bucket(match_id="match_id", buckets: int = MATCH_BUCKETS):
    """Stable bucket of a match id, used to lay out and prune the live ball store."""
    m = F.col(match_id) if isinstance(match_id, str) else match_id
    return F.pmod(F.xxhash64(m), F.lit(buckets)).cast("int")


def write_batch(rows: DataFrame, table_path: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write one batch's rows as ``table_path/batch_id=N``, at most once.

    The rows go to a fresh staging folder first and are committed by renaming
    it to ``batch_id=N``, so readers never see a partial batch. If batch N is
    already committed, a replayed batch (same checkpointed offsets, same rows)
    writes nothing. Nothing is deleted; an interrupted attempt leaves only its
    staging folder behind.
    """
    root = table_path.rstrip("/")
    final = f"{root}/batch_id={int(batch_id)}"
    fs, final_path, jvm = _hadoop_fs(rows.sparkSession, final)
    if fs.exists(final_path):
        return final
    staging = f"{root}/_staging/batch_id={int(batch_id)}-{uuid.uuid4().hex}"
    writer = rows.drop("batch_id").write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    fs.mkdirs(final_path.getParent())
    rename(fs, jvm.org.apache.hadoop.fs.Path(staging), final_path)
    return final


def rename(fs, source, target) -> None:
    """Rename a path, or fail: Hadoop only returns false where it can't."""
    if not fs.rename(source, target):
        raise OSError(f"{source} could not be renamed to {target}")


def read_batches(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    """Read a batch-partitioned table; ``batch_id`` comes from the folder names.

    With a schema, which names ``batch_id`` too, a table without batches is read as empty.
    """
    fs, root, jvm = _hadoop_fs(spark, table_path)
    reader = spark.read
    if schema is not None:
        if not (fs.exists(root) and fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, "batch_id=*"))):
            return spark.createDataFrame([], schema)
        reader = reader.schema(schema)
    return reader.option("basePath", table_path).parquet(f"{table_path.rstrip('/')}/batch_id=*")


def make_folder(spark: SparkSession, path: str) -> str:
    """Make sure that a folder exists, so that a stream can wait for its first file."""
    fs, folder, _ = _hadoop_fs(spark, path)
    fs.mkdirs(folder)
    return path


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def swap_in(spark: SparkSession, table_root: str, version_folder: str) -> None:
    """Make ``version_folder`` the current version of ``table_root``.

    Each swap writes a new pointer file whose name sorts after all earlier
    ones (time, then a random suffix); it is written under a temporary name
    and renamed, so readers see either the old or the new version, never a
    partial one. Old pointers are left in place.
    """
    fs, root, jvm = _hadoop_fs(spark, table_root)
    name = f"{CURRENT_POINTER}-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    tmp = jvm.org.apache.hadoop.fs.Path(root, f".{name}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(version_folder.encode("utf-8")))
    out.close()
    rename(fs, tmp, jvm.org.apache.hadoop.fs.Path(root, name))


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """The folder named by the table's newest pointer file, or None before the first swap."""
    fs, root, jvm = _hadoop_fs(spark, table_root)
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, f"{CURRENT_POINTER}-*")) if fs.exists(root) else []
    names = sorted(st.getPath().getName() for st in (statuses or []))
    if not names:
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(root, names[-1]))
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    name = reader.readLine()
    reader.close()
    return f"{table_root.rstrip('/')}/{name}"


def write_version(spark: SparkSession, rows: DataFrame, table_root: str,
                  sort_by: list[str] | None = None, files: int | None = None,
                  by_bucket: bool = False) -> str:
    """Write a complete new version of a table, then swap it in.

    With ``by_bucket`` the version is partitioned into ``bucket=B`` folders
    by match bucket, the layout the live job prunes to the matches it touches.
    """
    name = f"v-{uuid.uuid4().hex[:12]}"
    out = rows
    if by_bucket:
        out = out.withColumn("bucket", match_bucket("match_id"))
    if sort_by:
        keys = (["bucket"] if by_bucket else []) + sort_by
        out = (out.repartitionByRange(files, *keys) if files else out.repartitionByRange(*keys))
        out = out.sortWithinPartitions(*keys)
    writer = out.write.mode("errorifexists")
    if by_bucket:
        writer = writer.partitionBy("bucket")
    writer.parquet(f"{table_root.rstrip('/')}/{name}")
    swap_in(spark, table_root, name)
    return f"{table_root.rstrip('/')}/{name}"


def batch_root(table_root: str, batch_id: int) -> str:
    """Where a batch job keeps the versions of one batch, of which readers see the newest."""
    return f"{table_root.rstrip('/')}/batch-{int(batch_id)}"


def read_current_batches(spark: SparkSession, table_root: str, schema=None, without: int | None = None) -> DataFrame:
    """All batches that ``write_version`` wrote below ``batch_root``, each in its current version.

    ``without`` leaves one batch out. With a schema, a table without batches is read as empty.
    """
    fs, _, jvm = _hadoop_fs(spark, table_root)
    batches = [b.getPath().toString() for b in fs.globStatus(jvm.org.apache.hadoop.fs.Path(table_root, "batch-*")) or []]
    versions = [current_version(spark, b) for b in batches if without is None or not b.endswith(f"/batch-{int(without)}")]
    found = [v for v in versions if v]
    if schema is not None:
        return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)
    return spark.read.parquet(*found)


def clustered_for_lookup(balls: DataFrame, files: int | None = None) -> DataFrame:
    """Ball rows range-partitioned and sorted by match, innings, over and ball:
    few large files whose row-group statistics let match lookups skip data."""
    keys = ["match_id", "innings", "over", "ball"]
    ranged = balls.repartitionByRange(files, *keys) if files else balls.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys).select(*STORED_BALL_COLUMNS)


def merge_documents(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert: matches with a fresh document take it whole; every other match
    keeps its stored document. Only the fresh side's match ids are shuffled
    against the stored collection."""
    kept = stored.join(fresh.select("match_id"), "match_id", "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))


def cache_keys(events: DataFrame, batch_id) -> DataFrame:
    """The four cache keys made stale for each distinct match in a batch."""
    ids = events.select("match_id").distinct()
    keys = F.array(
        F.format_string("analytics:%s", "match_id"),
        F.format_string("scorecard:%s", "match_id"),
        F.format_string("match:%s:analytics", "match_id"),
        F.format_string("match:%s:scorecard", "match_id"),
    )
    bid = batch_id if hasattr(batch_id, "alias") else F.lit(batch_id)
    return ids.select(bid.cast("long").alias("batch_id"), "match_id", F.explode(keys).alias("cache_key"))
