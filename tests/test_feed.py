"""Poll classification, entry normalization and repeat suppression.

Poll bodies here are made up for the tests.
"""

import datetime as dt
import json

from creaseline.plans.ingest import published_events
from creaseline.schemas import FEED_POLL
from creaseline.sources.feed import normalize_entries, scan_polls

T0 = dt.datetime(2025, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def polls(spark, bodies, status=200, match="m1"):
    rows = []
    for i, b in enumerate(bodies):
        st, body = (b if isinstance(b, tuple) else (status, b))
        rows.append((i, match, T0 + dt.timedelta(seconds=5 * i), st, body, None))
    return spark.createDataFrame(rows, FEED_POLL)


def body(*entries):
    return json.dumps({"commentaryList": list(entries)})


def test_outcomes_and_entry_counts(spark):
    df = polls(spark, [(None, None), (500, "<html>oops</html>"), "", "  \n", "{}", '{"commentaryList": null}',
                       '{"commentaryList": []}', "{bad", "[1]", body({}, {}), '{"commentaryList": "x"}'])
    got = [(r.outcome, r.entry_count) for r in scan_polls(df).orderBy("poll_id").collect()]
    assert got == [("transport_error", None), ("http_error", None), ("empty", 0), ("empty", 0), ("ok", 0),
                   ("ok", 0), ("ok", 0), ("malformed", None), ("malformed", None), ("ok", 2), ("ok", None)]


def test_normalization_cases(spark):
    cases = [
        body({}),
        body({"overNumber": 12.3, "ballNbr": 75, "inningsId": 2, "runs": 4}),
        body({"overNumber": 12, "runs": 5}),
        body({"runs": 0, "isWicket": True}),
        body({"runs": "4"}),
        body({"runs": 4.9}),
        body({"runs": None}),
        body({"runs": "4.5"}),
        body({"batsmanName": None}),
        body({"isWicket": None}),
        body({"isWicket": "false"}),
        body({"runs": 1}, {"runs": 6}),
    ]
    rows = {r.poll_id: r for r in normalize_entries(scan_polls(polls(spark, cases))).collect()}
    assert rows[0].event_id == "m1:1:0.0:0" and rows[0].batsman == "Unknown Batter" and rows[0].is_dot
    assert rows[1].event_id == "m1:2:12.3:75" and rows[1].is_boundary
    assert rows[2].event_id == "m1:1:12.0:0" and not rows[2].is_boundary and not rows[2].is_dot
    assert rows[3].is_wicket and rows[3].is_dot
    assert rows[4].runs == 4 and rows[4].is_boundary
    assert rows[5].runs == 4
    assert rows[6].reason == "uncoercible runs" and rows[6].event_id is None
    assert rows[7].reason == "uncoercible runs"
    assert rows[8].batsman == "Unknown Batter"
    assert rows[9].is_wicket is False
    assert rows[10].is_wicket is False
    assert rows[11].runs == 1
    assert rows[0].timestamp == int(T0.timestamp() * 1000)


def test_consecutive_repeats_are_dropped(spark):
    a = {"overNumber": 1.1, "ballNbr": 1, "runs": 1}
    a_fixed = {"overNumber": 1.1, "ballNbr": 1, "runs": 2}
    b = {"overNumber": 1.2, "ballNbr": 2}
    bad = {"overNumber": 1.3, "ballNbr": -1}
    df = polls(spark, [body(a), body(a), body(b), body(a), body(bad), body(a), body(a_fixed), "{bad"])
    got = [(r.poll_id, r.event_id, r.runs) for r in published_events(df).orderBy("poll_id").collect()]
    assert got == [(0, "m1:1:1.1:1", 1), (2, "m1:1:1.2:2", 0), (3, "m1:1:1.1:1", 1)]
