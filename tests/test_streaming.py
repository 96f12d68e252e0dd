"""Streaming jobs: results independent of batching, restarts and replays."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creaseline.operators.analytics import analytics_documents
from creaseline.operators.store import read_batches
from creaseline.plans import common, ingest, live, store
from creaseline.schemas import FEED_POLL, MESSAGE
from creaseline.sources.topic import decode_values
from creaseline.streaming import monitors, producer
from creaseline.streaming.live import LiveTables, current_documents, start_feed_job, start_live_job, stored_balls, written_balls

SPAN = 800 * 86_400_000  # longer than the tables' span in milliseconds


def split_table(spark, df, folder, parts, order):
    """Write a table as several files, one per future micro-batch."""
    ranged = df.repartitionByRange(parts, order).sortWithinPartitions(order)
    ranged.write.parquet(folder)
    return folder


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.fixture(scope="module")
def split_messages(spark, small_tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("msgs") / "records")
    return split_table(spark, common.messages(spark, small_tables), folder, 4, "offset")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def read_count(spark, path):
    return read_batches(spark, path).count()


def test_restart_and_replay_change_nothing(spark, small_tables, split_messages, tmp_path):
    tables = LiveTables(str(tmp_path / "live"))
    base = common.stored_balls(spark, small_tables)
    src = stream(spark, split_messages, MESSAGE)
    q = start_live_job(spark, src, tables, base_balls=base, as_of="2027-01-01", trigger={"processingTime": "0 seconds"})
    q.processAllAvailable()
    q.stop()
    first = stored_balls(spark, tables, base).drop("batch_id")
    # Restart on the same checkpoint: nothing new to read, nothing changes.
    q = start_live_job(spark, stream(spark, split_messages, MESSAGE), tables, base_balls=base, as_of="2027-01-01")
    q.awaitTermination()
    assert same(stored_balls(spark, tables, base).drop("batch_id"), first)


def test_part_files_and_batch_boundaries_change_nothing(spark, small_tables, tmp_path):
    """Later copies may be consumed first, one file at a time; the earliest arrival still counts."""
    folder = tmp_path / "tables"
    msgs = common.messages(spark, small_tables).orderBy(F.desc("timestamp"))
    for name in ("ball_events", "analytics_docs"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    msgs.repartitionByRange(3, F.desc("timestamp")).write.parquet(f"{folder}/ball_messages.parquet")
    expected = live.stream_ball_store_append(spark, small_tables).drop("batch_id")
    assert same(live.stream_ball_store_append(spark, str(folder)).drop("batch_id"), expected)
    tables = LiveTables(str(tmp_path / "single"))
    base = common.stored_balls(spark, small_tables)
    start_live_job(spark, live.record_stream(spark, str(folder), files_per_trigger=1), tables, base_balls=base, as_of="2027-01-01").awaitTermination()
    assert same(stored_balls(spark, tables, base).drop("batch_id"), expected)


def test_batch_with_nothing_new(spark, small_tables, tmp_path):
    """A topic whose balls are all stored already runs through and adds nothing."""
    full = live.stream_ball_store_append(spark, small_tables)
    tables = LiveTables(str(tmp_path / "again"))
    start_live_job(spark, live.record_stream(spark, small_tables), tables, base_balls=full, as_of="2027-01-01").awaitTermination()
    assert same(stored_balls(spark, tables, full), full)


def publish_all(spark, source, root, lateness=SPAN):
    """Say that the feed is complete, publish what was held back and return the records on the topic."""
    last = datetime(2027, 6, 1)
    producer.declare_complete(spark, root, last, lateness)
    producer.publish(spark, source, root, lateness).awaitTermination()
    events = producer.published_events(spark, root)
    records = decode_values(read_batches(spark, f"{root}/topic"), keep=[]).drop("raw")
    assert same(records, events.select(*records.columns))
    return events.drop("batch_id")


def test_producer_stream_equals_batch(spark, small_tables, tmp_path):
    folder = split_table(spark, common.polls(spark, small_tables), str(tmp_path / "polls"), 3, "poll_id")
    root = str(tmp_path / "producer")
    for q in producer.start_producer(spark, stream(spark, folder, FEED_POLL), root, SPAN):
        q.awaitTermination()
    got = publish_all(spark, stream(spark, folder, FEED_POLL), root)
    exp = ingest.commentary_feed_to_topic(spark, small_tables)
    assert same(got.select(*exp.columns), exp)


def test_sessions_and_windows_equal_batch(spark, small_tables, split_messages, tmp_path):
    tables = LiveTables(str(tmp_path / "dedup"))
    files, src = _part_files(split_messages), str(tmp_path / "src")

    def follow():
        """One run of the ball store and of both monitors, over all that has landed by then."""
        start_live_job(spark, stream(spark, src, MESSAGE), tables, documents=False).awaitTermination()
        monitors.start_sessions(spark, tables, str(tmp_path / "sessions")).awaitTermination()
        late = monitors.lateness_of_all(written_balls(spark, tables))
        monitors.start_windows(spark, tables, str(tmp_path / "windows"), late).awaitTermination()

    # Later records first, so that the second run brings earlier copies of known balls.
    _stage_files(files[2:], src)
    follow()
    _stage_files(files[:2], src)
    follow()
    got = monitors.latest_sessions(spark, str(tmp_path / "sessions"))
    from creaseline.operators.dedup import first_arrivals, as_stored_rows
    events = as_stored_rows(first_arrivals(common.accepted(spark, small_tables)))
    assert same(got, monitors.sessions(events))
    win = monitors.latest_windows(spark, str(tmp_path / "windows"))
    expected = events.groupBy("match_id", F.window("timestamp", "5 minutes").alias("w")).agg(
        F.sum("runs").cast("long").alias("runs"), F.count_if(F.col("is_wicket")).alias("wickets"),
        F.count_if(F.col("is_boundary")).alias("boundaries"), F.count(F.lit(1)).alias("balls")).select(
        "match_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "runs", "wickets",
        "boundaries", "balls")
    assert same(win.select(*expected.columns), expected)


def _part_files(folder):
    import glob
    return sorted(glob.glob(f"{folder}/part-*.parquet"))


def _stage_files(files, target):
    import shutil
    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(f, target)


def test_producer_resumes_with_its_state(spark, small_tables, tmp_path):
    every = split_table(spark, common.polls(spark, small_tables), str(tmp_path / "all"), 3, "poll_id")
    files, src, root = _part_files(every), str(tmp_path / "src"), str(tmp_path / "producer")
    _stage_files(files[:1], src)
    for q in producer.start_producer(spark, stream(spark, src, FEED_POLL), root, SPAN):
        q.awaitTermination()
    _stage_files(files[1:], src)
    for q in producer.start_producer(spark, stream(spark, src, FEED_POLL), root, SPAN):
        q.awaitTermination()
    got = publish_all(spark, stream(spark, src, FEED_POLL), root)
    exp = ingest.commentary_feed_to_topic(spark, small_tables)
    assert same(got.select(*exp.columns), exp)


def test_session_rule(spark):
    def split(*minutes_and_runs):
        rows = [("m", f"e{i}", runs, datetime(2026, 1, 1) + timedelta(minutes=m)) for i, (m, runs) in enumerate(minutes_and_runs)]
        balls = spark.createDataFrame(rows, "match_id string, event_id string, runs int, timestamp timestamp")
        return sorted((r.balls, r.runs, (r.session_end - r.session_start).total_seconds() / 60) for r in monitors.sessions(balls).collect())

    assert split((0, 1), (10, 4), (50, 6)) == [(1, 6, 0), (2, 5, 10)]
    # A late ball in between joins the two.
    assert split((0, 1), (10, 4), (50, 6), (35, 0)) == [(4, 11, 50)]
    # A gap of exactly thirty minutes stays inside the session.
    assert split((0, 0), (30, 0)) == [(2, 0, 30)]
    assert len(split((0, 0), (30 + 1 / 60000, 0))) == 2


def test_stream_start_restores_partition_setting(spark, small_tables, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    records = spark.readStream.schema(MESSAGE).option("pathGlobFilter", "ball_messages.parquet").parquet(small_tables)
    q = monitors.start_reject_monitor(spark, records, str(tmp_path / "rejects"), partitions=3)
    q.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_producer_publishes_settled_events_only(spark, data_root, tmp_path):
    """With three hours' lateness and polls in time order, most events are published as the feed goes on, and none is withdrawn."""
    tables = f"{data_root}/sf0.01"
    folder = split_table(spark, common.polls(spark, tables), str(tmp_path / "polls"), 4, "polled_at")
    # The file source takes files by modification time: make it follow the time order of the slices.
    for i, f in enumerate(_part_files(folder)):
        os.utime(f, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    root, lateness = str(tmp_path / "producer"), 3 * 3600 * 1000
    producer.publish(spark, stream(spark, folder, FEED_POLL), root, lateness).awaitTermination()
    exp = ingest.commentary_feed_to_topic(spark, tables)
    early = producer.published_events(spark, root).select(*exp.columns)
    assert early.count() > exp.count() / 2 and early.exceptAll(exp).isEmpty()
    got = publish_all(spark, stream(spark, folder, FEED_POLL), root, lateness)
    assert same(got.select(*exp.columns), exp)


def feed_documents(spark, tables_dir, as_of):
    """What the feed should leave, from the batch jobs: documents of matches with published events, over all their balls."""
    order = Window.partitionBy("event_id").orderBy("timestamp", "poll_id")
    published = ingest.commentary_feed_to_topic(spark, tables_dir)
    first = published.withColumn("n", F.row_number().over(order)).filter("n = 1")
    stored = common.stored_balls(spark, tables_dir).select("event_id", "match_id", "runs", "is_wicket", "is_dot", "is_boundary")
    balls = stored.unionByName(first.join(stored, "event_id", "left_anti").select(*stored.columns))
    docs = analytics_documents(balls.join(published, "match_id", "left_semi"), F.lit(as_of).cast("timestamp"))
    return docs.unionByName(common.documents(spark, tables_dir).select(*docs.columns).join(docs, "match_id", "left_anti"))


def test_feed_job_in_two_runs_with_late_polls(spark, small_tables, tmp_path):
    """The latest polls land first and one at a time; the result is that of the batch jobs all the same."""
    every = split_table(spark, common.polls(spark, small_tables), str(tmp_path / "all"), 3, "polled_at")
    files, src, tables = _part_files(every), str(tmp_path / "src"), LiveTables(str(tmp_path / "feed"))
    base, as_of = common.stored_balls(spark, small_tables), "2027-01-01 00:00:00"
    for part in (files[2:], files[:2]):
        _stage_files(part, src)
        for q in start_feed_job(spark, stream(spark, src, FEED_POLL), tables, SPAN, base_balls=base, as_of=as_of):
            q.awaitTermination()
    got = current_documents(spark, tables, common.documents(spark, small_tables))
    assert same(got, feed_documents(spark, small_tables, as_of))
    exp = ingest.commentary_feed_to_topic(spark, small_tables)
    assert same(publish_all(spark, stream(spark, src, FEED_POLL), tables.root).select(*exp.columns), exp)
    assert same(read_batches(spark, tables.rejects).drop("batch_id"), ingest.poll_rejects(common.polls(spark, small_tables)))
    keys = read_batches(spark, tables.cache_keys).select("match_id", "cache_key").distinct()
    assert keys.count() == 4 * exp.select("match_id").distinct().count()


def test_monitors_and_feed_on_empty_tables(spark, small_tables, tmp_path):
    for name in ("ball_events", "analytics_docs", "ball_messages", "feed_polls"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (live.stream_windowed_match_runs, live.stream_match_sessions, live.stream_feed_to_analytics, live.stream_commentary_to_topic):
        assert job(spark, str(tmp_path)).isEmpty()


def test_reject_monitor_accumulates_across_batches(spark, small_tables, split_messages, tmp_path):
    out = str(tmp_path / "rejects")
    monitors.start_reject_monitor(spark, stream(spark, split_messages, MESSAGE), out).awaitTermination()
    got = monitors.latest_reject_counts(spark, out)
    rejects = ingest.ball_message_rejects(spark, small_tables).filter("reason != 'ok'")
    stamps = common.messages(spark, small_tables).select("partition", "offset", "timestamp").distinct()
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / F.lit(86400)).cast("int"))
    expected = rejects.join(stamps, ["partition", "offset"]).groupBy(day.alias("day"), "stage", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.min(F.struct("partition", "offset")).alias("f")).select(
        "day", "stage", "reason", "records", F.col("f.partition").alias("sample_partition"),
        F.col("f.offset").alias("sample_offset"))
    assert same(got.select(*expected.columns), expected)
