"""Decoded fields, poll scan, store append, batch-scope analytics and the reject
summary against plain-Python versions."""

import json
from collections import Counter

import pytest
from pyref import FIELDS, accepted_records, decode
from test_producer_python import normalize

from creaseline.plans import common, ingest, store


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_decoded_fields(spark, tables):
    msgs = common.messages(spark, tables)
    expected = Counter()
    for r in msgs.collect():
        e = decode(r.value) or {f: None for f in FIELDS}
        expected[(r.partition, r.offset, *[e[f] for f in FIELDS])] += 1
    got = Counter(tuple(r) for r in ingest.ball_event_decode(spark, tables).collect())
    assert got == expected


def scan(body, status):
    if status is None:
        return "transport_error", None
    if not 200 <= status <= 299:
        return "http_error", None
    if body is None or not body.strip():
        return "empty", 0
    try:
        obj = json.loads(body)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    cl = obj.get("commentaryList")
    return "ok", (0 if cl is None else len(cl) if isinstance(cl, list) else None)


def test_poll_scan(spark, tables):
    expected = {r.poll_id: scan(r.body, r.http_status) for r in common.polls(spark, tables).collect()}
    got = {r.poll_id: (r.outcome, r.entry_count) for r in ingest.commentary_payload_scan(spark, tables).collect()}
    assert got == expected


def test_store_append_rows(spark, tables):
    stored = {r.event_id for r in common.stored_balls(spark, tables).select("event_id").collect()}
    first = {}
    for r, e in accepted_records(spark, common.messages(spark, tables)):
        k = (r.timestamp, r.partition, r.offset)
        if e["event_id"] not in stored and (e["event_id"] not in first or k < first[e["event_id"]][0]):
            first[e["event_id"]] = (k, e)
    expected = {eid: (e["match_id"], e["innings"], e["over"], e["ball"], e["batsman"], e["bowler"], e["runs"],
                      bool(e["is_wicket"]), bool(e["is_boundary"]), bool(e["is_dot"]), e["delivery_type"],
                      e["timestamp"], 7) for eid, (_, e) in first.items()}
    got = {r.event_id: (r.match_id, r.innings, r.over, r.ball, r.batsman, r.bowler, r.runs, r.is_wicket,
                        r.is_boundary, r.is_dot, r.delivery_type, int(round(r.timestamp.timestamp() * 1e6)) // 1000,
                        r.batch_id) for r in store.ball_event_store_append(spark, tables, batch_id=7).collect()}
    assert got == expected


def test_reject_summary(spark, tables):
    from test_rejects_python import reason
    expected = Counter()
    for r in common.messages(spark, tables).collect():
        why = reason(decode(r.value))
        if why != "ok":
            stage = "decode" if why == "malformed" or why.startswith("missing") else "validate"
            expected[("topic", stage, why)] += 1
    for p in common.polls(spark, tables).collect():
        outcome, count = scan(p.body, p.http_status)
        if outcome in ("transport_error", "http_error", "malformed"):
            expected[("poll", "fetch", outcome)] += 1
        elif outcome == "ok" and count:
            entry = json.loads(p.body)["commentaryList"][0]
            ms = int(round(p.polled_at.timestamp() * 1e6)) // 1000
            _, why, _ = normalize(p.poll_id, p.match_id, ms, entry if isinstance(entry, dict) else {})
            if why != "ok":
                expected[("poll", "normalize", why)] += 1
    got = {(r.source, r.stage, r.reason): r.records for r in ingest.reject_summary(spark, tables).collect()}
    assert got == dict(expected)
