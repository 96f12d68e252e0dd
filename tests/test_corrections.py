"""Innings totals from the change log against plain Python, for any order and batching."""

import glob
import os
import shutil
from collections import defaultdict

from creaseline.plans import common, live
from creaseline.schemas import MESSAGE
from creaseline.session import batch_settings
from creaseline.streaming.corrections import CHANGE, VERSION, CorrectionTables, changes_by, corrected_totals, start_corrections
from pyref import accepted_records


def expected_totals(spark, tables):
    versions = defaultdict(list)
    outcome = lambda b: (b["runs"], *(bool(b[f]) for f in ("is_wicket", "is_dot", "is_boundary")))
    for b in common.stored_balls(spark, tables).collect():
        versions[b.event_id].append(((round(b.timestamp.timestamp() * 1e6) // 1000, 0), b.match_id, b.innings, outcome(b)))
    for r, e in accepted_records(spark, common.messages(spark, tables)):
        versions[e["event_id"]].append(((e["timestamp"], 1, r.timestamp, r.partition, r.offset), e["match_id"], e["innings"], outcome(e)))
    totals = defaultdict(lambda: [0] * 6)
    for found in versions.values():
        found.sort(key=lambda v: v[0])
        (_, match, innings, last), first = found[-1], found[0][3]
        for i, x in enumerate((*last, 1, last != first)):
            totals[match, innings][i] += x
    return {(*k, *v) for k, v in totals.items()}


def test_totals_follow_corrections(spark, data_root):
    for scale in ("sf0.01", "odd"):
        got = live.stream_corrected_innings_totals(spark, f"{data_root}/{scale}").collect()
        expected = expected_totals(spark, f"{data_root}/{scale}")
        assert {tuple(r) for r in got} == expected and len(got) == len(expected)
        assert sum(r.corrected for r in got) > 0


def test_runs_and_order_do_not_matter(spark, small_tables, tmp_path):
    """The latest records come first, in two runs of several batches."""
    common.messages(spark, small_tables).repartitionByRange(4, "timestamp").write.parquet(f"{tmp_path}/all")
    files, tables = sorted(glob.glob(f"{tmp_path}/all/part-*.parquet"), reverse=True), CorrectionTables(f"{tmp_path}/job")
    os.makedirs(f"{tmp_path}/landed")
    for part in (files[:2], files[2:]):
        for f in part:
            shutil.copy(f, f"{tmp_path}/landed")
        records = spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/landed")
        start_corrections(spark, records, tables, common.stored_balls(spark, small_tables)).awaitTermination()
    assert {tuple(r) for r in corrected_totals(spark, tables).collect()} == expected_totals(spark, small_tables)
    log = spark.read.schema(CHANGE).parquet(tables.changes)
    assert log.groupBy("event_id").sum("change").filter("`sum(change)` != 1").isEmpty()


def test_changes_read_the_log_once(spark, tmp_path):
    """A new ball, a corrected one, one with nothing new and one whose match is unknown; all made up for the test."""
    version = lambda ms, runs, match="m": (ms, True, None, 0, ms, match, 1, runs, False, False, False)
    first, second, odd = version(1, 0), version(2, 4), version(3, None, None)
    seen = [("new", first, first), ("corrected", second, second), ("same", first, first), ("odd", odd, odd)]
    known = [("corrected", (first, first)), ("same", (first, second)), ("odd", (first, first))]
    spark.createDataFrame(seen, f"event_id string, earliest {VERSION}, latest {VERSION}").write.parquet(f"{tmp_path}/seen")
    spark.createDataFrame(known, f"event_id string, known struct<earliest: {VERSION}, latest: {VERSION}>").write.parquet(f"{tmp_path}/known")
    log = changes_by(spark.read.parquet(f"{tmp_path}/seen"), spark.read.parquet(f"{tmp_path}/known"))
    assert {(r.event_id, r.change, r.match_id, r.runs, r.corrected) for r in log.collect()} == {
        ("new", 1, "m", 0, False), ("corrected", 1, "m", 4, True), ("corrected", -1, "m", 0, False), ("odd", 1, None, None, True), ("odd", -1, "m", 0, False)}
    assert log._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2


def test_jobs_on_large_batches_take_more_tasks(spark, tmp_path):
    """Streams run with one partition per core; jobs on their batches don't."""
    used = []

    def run(batch, batch_id):
        with batch_settings(batch, 37):
            used.append(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            used.append("AdaptiveSparkPlan" in batch.groupBy("id").count()._jdf.queryExecution().executedPlan().toString())
        used.append(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    spark.range(5).write.parquet(f"{tmp_path}/in")
    (spark.readStream.schema("id long").parquet(f"{tmp_path}/in").writeStream.foreachBatch(run)
     .option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    assert used == ["37", True, spark.conf.get("spark.sql.shuffle.partitions")]
