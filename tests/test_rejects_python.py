"""Reject reasons of every topic record against the rules written in plain Python."""

import json
from collections import Counter

import pytest

from creaseline.operators.validation import classify_messages
from creaseline.plans import common

FIELDS = ["event_id", "match_id", "innings", "over", "ball", "batsman", "bowler", "runs", "is_wicket",
          "is_boundary", "is_dot", "delivery_type", "timestamp"]
INTS = {"innings": 2**31, "ball": 2**31, "runs": 2**31, "timestamp": 2**63}


def decode(value):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if f in INTS:
            ok = isinstance(v, int) and not isinstance(v, bool) and -INTS[f] <= v < INTS[f]
        elif f == "over":
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
        elif f.startswith("is_"):
            ok = isinstance(v, bool)
        else:
            ok = isinstance(v, str)
        out[f] = v if ok else None
    return out


def reason(e):
    if e is None or all(e[f] is None for f in FIELDS):
        return "malformed"
    for f in ["event_id", "match_id", "innings", "over", "ball", "runs", "timestamp"]:
        if e[f] is None:
            return f"missing {f}"
    if not e["match_id"].strip():
        return "match_id cannot be empty"
    if e["innings"] <= 0:
        return "innings must be positive"
    if e["ball"] < 0:
        return "ball cannot be negative"
    if e["runs"] < 0:
        return "runs cannot be negative"
    if e["timestamp"] <= 0:
        return "timestamp must be positive epoch milliseconds"
    return "ok"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reasons_match_python(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    msgs = common.messages(spark, d)
    expected = Counter((r.partition, r.offset, reason(decode(r.value))) for r in msgs.collect())
    got = Counter((r.partition, r.offset, r.reason)
                  for r in classify_messages(msgs, keep=["partition", "offset"]).collect())
    assert got == expected
