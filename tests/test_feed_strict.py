"""Odd poll bodies, made up for the tests: what counts as one JSON object and how its keys are read."""

import datetime as dt

from creaseline.operators.store import read_current_batches
from creaseline.plans import ingest
from creaseline.schemas import FEED_POLL
from creaseline.sources.feed import normalize_entries, scan_polls
from creaseline.streaming.producer import candidate_events

BODIES = {
    1: '{"commentaryList": [{"overNumber": 0.0001, "runs": 4}]}',
    2: '{"commentaryList": [{"overNumber": true, "runs": "x"}]}',
    3: '{"commentaryList": [{"runs": 1, "runs": 2}]}',
    4: '{"commentaryList": []} and more',
    5: '{"commentaryList": []}{}',
    6: '{"commentaryList": [{"inningsId": 0}]}',
    7: '{"commentaryList": [{"overNumber": 12345678}]}',
}


def polls(spark):
    at = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, f"m{i}", at, 200, b, None) for i, b in BODIES.items()], FEED_POLL)


def test_bodies_are_whole_objects(spark):
    got = {r.poll_id: (r.outcome, r.entry_count) for r in scan_polls(polls(spark)).collect()}
    assert got == {1: ("ok", 1), 2: ("ok", 1), 3: ("ok", 1), 4: ("malformed", None), 5: ("malformed", None),
                   6: ("ok", 1), 7: ("ok", 1)}


def test_entries(spark):
    got = {r.poll_id: r for r in normalize_entries(scan_polls(polls(spark))).collect()}
    assert got[1].event_id == "m1:1:0.0001:0"
    assert got[2].reason == "uncoercible overNumber"
    assert got[3].runs == 2
    assert got[7].event_id == "m7:1:12345678.0:0"


def test_rejects_keep_match_and_text(spark):
    got = {(r.match_id, r.stage, r.reason, r.raw) for r in ingest.poll_rejects(polls(spark)).collect()}
    assert got == {("m2", "normalize", "uncoercible overNumber", BODIES[2]), ("m4", "fetch", "malformed", BODIES[4]),
                   ("m5", "fetch", "malformed", BODIES[5]), ("m6", "validate", "innings must be positive", BODIES[6])}


def odd_polls(spark):
    """The polls above with failed, blank and repeated ones, and lists that hold no entry; all made up for the test."""
    at, ball = dt.datetime(2025, 1, 2), '{"commentaryList": [{"runs": 1}]}'
    more = [(8, "m8", at, 503, ball, None), (9, "m9", at, None, ball, "timeout"), (10, "m10", at, 200, None, None), (11, "m11", at, 200, " ", None),
            (12, "m12", at, 200, '{"commentaryList": null}', None), (13, "m13", at, 200, '{"commentaryList": {"runs": 1}}', None),
            (14, "m14", at, 200, '[{"runs": 1}]', None), (15, "m15", at, 200, '{"commentaryList": [null]}', None),
            (16, "m16", at, 200, ball, None), (16, "m16", at, 200, ball, None), (17, None, at, 200, ball, None), (18, " ", at, 200, ball, None)]
    return polls(spark).union(spark.createDataFrame(more, FEED_POLL))


def test_one_pass_gives_events_and_rejects(spark):
    found = odd_polls(spark)
    entries = ingest.poll_entries(found).persist()
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(candidate_events(found, entries)) == rows(candidate_events(found))
    assert rows(ingest.poll_rejects(found, entries)) == rows(ingest.poll_rejects(found))
    assert ingest.poll_rejects(found)._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
    assert sorted(r.poll_id for r in entries.filter("reason = 'ok'").collect()) == [1, 3, 7, 15, 16, 16, 17]
    assert sorted(r.match_id for r in entries.filter("stage = 'fetch'").collect()) == ["m14", "m4", "m5", "m8", "m9"]
    entries.unpersist()


def test_publishing_twice_keeps_one_batch(spark, small_tables, tmp_path):
    for _ in range(2):
        ingest.publish_polls(spark, small_tables, str(tmp_path), 3)
    published = ingest.commentary_feed_to_topic(spark, small_tables)
    assert read_current_batches(spark, f"{tmp_path}/topic").count() == published.count() > 0
