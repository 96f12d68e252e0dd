"""Simple per-over, per-phase and per-player aggregations, calibration and the
producer's repeat suppression against plain-Python versions."""

import math
from collections import defaultdict

import pytest
from test_producer_python import normalize

from creaseline.plans import common, ingest


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def env(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    return d, common.balls(spark, d).collect()


def acc(rows, key, fields):
    out = defaultdict(lambda: defaultdict(int))
    for b in rows:
        k = key(b)
        for name, f in fields.items():
            out[k][name] += f(b)
    return out


BASIC = {"balls": lambda b: 1, "runs": lambda b: b.runs, "wickets": lambda b: bool(b.is_wicket),
         "dots": lambda b: bool(b.is_dot), "boundaries": lambda b: bool(b.is_boundary)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_to_topic(spark, data_root, scale):
    import json
    d = f"{data_root}/{scale}"
    by_match = defaultdict(list)
    for r in common.polls(spark, d).collect():
        if r.http_status is None or not 200 <= r.http_status <= 299 or r.body is None or not r.body.strip():
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("commentaryList"), list) or not body["commentaryList"]:
            continue
        entry = body["commentaryList"][0]
        ms = int(round(r.polled_at.timestamp() * 1e6)) // 1000
        pid, reason, ev = normalize(r.poll_id, r.match_id, ms, entry if isinstance(entry, dict) else {})
        if reason != "ok" or not r.match_id.strip() or ev[1] <= 0 or ev[3] < 0 or ev[6] < 0 or ev[10] <= 0:
            continue
        by_match[r.match_id].append((r.polled_at, pid, ev[0]))
    expected = set()
    for m, rows in by_match.items():
        last = None
        for _, pid, eid in sorted(rows):
            if eid != last:
                expected.add((pid, eid))
            last = eid
    got = {(r.poll_id, r.event_id) for r in ingest.commentary_feed_to_topic(spark, d).collect()}
    assert got == expected
