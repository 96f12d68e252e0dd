"""Producer schema check, decode and reject rules on hand-made topic records.

All events here are made up for the tests.
"""

import json

import pytest

from creaseline.operators.validation import classify_messages, validate_event_schema
from creaseline.schemas import MESSAGE
from creaseline.sources.topic import decode_values

BASE = {"event_id": "m1:1:0.1:1", "match_id": "m1", "innings": 1, "over": 0.1, "ball": 1,
        "batsman": "bat0", "bowler": "bowl0", "runs": 1, "is_wicket": False, "is_boundary": False,
        "is_dot": False, "delivery_type": "legal", "timestamp": 1704067207179}


def variant(change=None, drop=()):
    e = dict(BASE)
    e.update(change or {})
    for k in drop:
        e.pop(k)
    return json.dumps(e)


VALIDATION_CASES = [
    (variant(), "ok"),
    (variant({"extra": "x"}), "ok"),
    (variant({"over": 3}), "ok"),
    (variant({"over": -1.0}), "ok"),
    (variant({"ball": 0}), "ok"),
    (variant({"runs": True}), "ok"),
    (variant(drop=["bowler"]), "missing field: bowler"),
    (variant({"batsman": None}), "invalid type for batsman: expected str"),
    (variant({"runs": 1.0}), "invalid type for runs: expected int"),
    (variant({"runs": "1"}), "invalid type for runs: expected int"),
    (variant({"over": "0.1"}), "invalid type for over: expected float-compatible"),
    (variant({"is_dot": 0}), "invalid type for is_dot: expected bool"),
    (variant({"match_id": " \t"}), "match_id cannot be empty"),
    (variant({"innings": 0}), "innings must be positive"),
    (variant({"ball": -1}), "ball cannot be negative"),
    (variant({"runs": -1}), "runs cannot be negative"),
    (variant({"timestamp": 0}), "timestamp must be positive epoch milliseconds"),
    (variant({"innings": "1"}, drop=["bowler"]), "invalid type for innings: expected int"),
    (variant({"innings": 0}, drop=["timestamp"]), "missing field: timestamp"),
    (variant({"innings": 0, "runs": -1}), "innings must be positive"),
    (variant({"timestamp": 10**20}), "ok"),
    (variant({"runs": 10**40}), "ok"),
    (variant().replace("1704067207179", "1" + "0" * 20 + ".0"), "invalid type for timestamp: expected int"),
    (variant()[:-1] + ', "runs": -1}', "runs cannot be negative"),
    (variant() + " x", "malformed"),
    (variant() + variant(), "malformed"),
    (variant() + ", " + variant(), "malformed"),
    (variant().replace('"', "'"), "malformed"),
    ("{bad", "malformed"),
    ("[1, 2]", "malformed"),
    ("", "malformed"),
]


def records(spark, values):
    rows = [(b"m1", v.encode("utf-8") if isinstance(v, str) else v, "t", 0, i, None, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE)


def test_validation_reasons(spark):
    df = records(spark, [c[0] for c in VALIDATION_CASES])
    got = {r.offset: r.reason for r in validate_event_schema(df).collect()}
    assert [got[i] for i in range(len(VALIDATION_CASES))] == [c[1] for c in VALIDATION_CASES]


def test_decode_nulls_bad_fields_only(spark):
    values = ["{bad", "{}", "", None, variant({"innings": True}), variant({"runs": 1.0}),
              variant({"ball": 3000000000}), variant({"is_wicket": "true"}), variant({"is_dot": 1}),
              variant({"batsman": 5}), b'{"event_id": "m1:1:0.1:1", "batsman": "caf\xff"}']
    rows = {r.offset: r for r in decode_values(records(spark, values)).collect()}
    for i in range(4):
        assert all(rows[i][f] is None for f in BASE)
    assert rows[4].innings is None and rows[4].runs == 1
    assert rows[5].runs is None and rows[5].innings == 1
    assert rows[6].ball is None
    assert rows[7].is_wicket is None
    assert rows[8].is_dot is None
    assert rows[9].batsman == "5"
    assert rows[10].batsman == "caf�"


def test_decode_reads_whole_objects_with_their_types(spark):
    whole = variant()
    values = [whole + " x", whole + whole, whole + "," + whole, whole + "]", whole.replace('"', "'"),
              whole[:-1] + ', "runs": 4}', variant({"over": "NaN", "batsman": True, "bowler": {"a": 1}}),
              variant({"batsman": "true", "bowler": "[x", "match_id": "1.50"}),
              whole.replace('"bat0"', "12.50").replace('"bowl0"', "[1]"), " " + whole + "\n"]
    rows = {r.offset: r for r in decode_values(records(spark, values)).collect()}
    for i in range(5):
        assert all(rows[i][f] is None for f in BASE), values[i]
    assert rows[5].runs == 4
    assert (rows[6].over, rows[6].batsman, rows[6].bowler, rows[6].runs) == (None, None, None, 1)
    assert (rows[7].batsman, rows[7].bowler, rows[7].match_id) == ("true", "[x", "1.50")
    assert (rows[8].batsman, rows[8].bowler) == ("12.50", None)
    assert rows[9].match_id == "m1"


def test_reject_rules_and_stages(spark):
    values = [variant(), "{bad", variant(drop=["runs"]), variant({"innings": "2"}), variant({"match_id": "　"}),
              variant({"innings": 0, "runs": -1}), variant({"timestamp": -5}), variant({"batsman": None}),
              None]
    got = {r.offset: (r.stage, r.reason) for r in classify_messages(records(spark, values),
                                                                     keep=["partition", "offset"]).collect()}
    assert got == {
        0: (None, "ok"), 1: ("decode", "malformed"), 2: ("decode", "missing runs"),
        3: ("decode", "missing innings"), 4: ("validate", "match_id cannot be empty"),
        5: ("validate", "innings must be positive"),
        6: ("validate", "timestamp must be positive epoch milliseconds"), 7: (None, "ok"),
        8: ("decode", "malformed"),
    }


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_accepted_rows_are_exactly_ok(spark, request, tables):
    from creaseline.plans import common

    d = request.getfixturevalue(tables)
    msgs = common.messages(spark, d)
    cls = classify_messages(msgs, keep=["partition", "offset"])
    assert cls.count() == msgs.count()
    assert cls.filter("reason = 'ok'").filter("stage is not null").count() == 0
