"""Spark session settings and the shared work folder for checkpoints and tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "creaseline", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir`` as configured by the
    deployment. Only when it is unset (local runs and tests) is a fresh
    folder made and registered as the checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if configured:
        if not current.isDefined():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current.isDefined():
        # Spark appends a per-application folder; keep its parent.
        return os.path.dirname(current.get().rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="creaseline-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def saved_step(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table under the work root and go on from there.

    Unlike a checkpoint, the table's size is known afterwards, so Spark can decide to broadcast it.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _changed(spark: SparkSession, wanted: dict[str, str]):
    previous = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def batch_tasks(spark: SparkSession, partitions: int | None) -> int:
    """Shuffle partitions for the jobs of a stream's micro-batches: ``partitions``, else the session's."""
    return partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))


def batch_settings(batch: DataFrame, tasks: int):
    """Let the jobs on one micro-batch take as many tasks as its data needs.

    Streams fix their partitions for the sake of their state and plan without adaptive execution. Jobs on a
    micro-batch keep no state, and a first batch can hold years of records.
    """
    return _changed(batch.sparkSession, {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.enabled": "true"})


@contextmanager
def stream_settings(spark: SparkSession, partitions: int | None, keyed_state: bool = False):
    """Start a streaming query with ``partitions`` shuffle (and state) partitions.

    A query clones the session's settings when it starts and keeps its state
    partitioning for life, so the settings are applied only while the query
    starts and the caller's values are restored right after. The default is the
    cluster's core count. ``keyed_state`` picks the state store that stateful
    processors with timers need.
    """
    wanted = {"spark.sql.shuffle.partitions": str(partitions or spark.sparkContext.defaultParallelism)}
    if keyed_state:
        wanted["spark.sql.streaming.stateStore.providerClass"] = \
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    with _changed(spark, wanted):
        yield
