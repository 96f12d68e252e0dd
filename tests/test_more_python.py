"""Publish round trip, live monitors, feed health and the consistency audit
against plain-Python versions."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyref import accepted_records, decode

from creaseline.plans import common, ingest, live, quality

UTC = dt.timezone.utc


def naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def env(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    return d, accepted_records(spark, common.messages(spark, d))


def first_arrivals(acc):
    first = {}
    for r, e in acc:
        k = (r.timestamp, r.partition, r.offset)
        if e["event_id"] not in first or k < first[e["event_id"]][0]:
            first[e["event_id"]] = (k, e)
    return [e for _, e in first.values()]


def test_publish_round_trip(spark, env):
    d, _ = env
    stored = {r.event_id: r for r in common.stored_balls(spark, d).collect()}
    for rec in ingest.ball_event_publish(spark, d).collect():
        e = decode(bytes(rec.value))
        s = stored[rec.event_id]
        assert bytes(rec.key).decode() == s.match_id and rec.topic == "live.ball.events"
        ms = int(round(s.timestamp.timestamp() * 1e6)) // 1000
        assert e == {**{f: s[f] for f in e if f != "timestamp"}, "timestamp": ms}


def test_windowed_runs(spark, env):
    d, acc = env
    w = defaultdict(lambda: [0, 0, 0, 0])
    for e in first_arrivals(acc):
        start = e["timestamp"] // 300000 * 300000
        x = w[(e["match_id"], start)]
        x[0] += e["runs"]
        x[1] += bool(e["is_wicket"])
        x[2] += bool(e["is_boundary"])
        x[3] += 1
    got = {(r.match_id, int(round(r.window_start.timestamp() * 1000))): [r.runs, r.wickets, r.boundaries, r.balls]
           for r in live.stream_windowed_match_runs(spark, d).collect()}
    assert got == dict(w)


def test_sessions(spark, env):
    d, acc = env
    by_match = defaultdict(list)
    for e in first_arrivals(acc):
        by_match[e["match_id"]].append((e["timestamp"], e["event_id"], e["runs"]))
    expected = set()
    for m, evs in by_match.items():
        evs.sort(key=lambda x: (x[0], x[1].encode()))
        cur = None
        for ts, _, runs in evs:
            if cur is None or ts - cur[1] > 30 * 60 * 1000:
                if cur:
                    expected.add((m, *cur))
                cur = [ts, ts, 0, 0]
            cur[1] = ts
            cur[2] += 1
            cur[3] += runs
        expected.add((m, *cur))
    got = {(r.match_id, int(round(r.session_start.timestamp() * 1000)), int(round(r.session_end.timestamp() * 1000)),
            r.balls, r.runs) for r in live.stream_match_sessions(spark, d).collect()}
    assert got == {tuple(x) for x in expected}


def test_reject_monitor_equals_batch_counts(spark, env):
    d, _ = env
    rejects = ingest.ball_message_rejects(spark, d).filter("reason != 'ok'")
    msgs = {(r.partition, r.offset): r.timestamp for r in common.messages(spark, d).collect()}
    counts, sample = Counter(), {}
    for r in rejects.collect():
        k = (naive(msgs[(r.partition, r.offset)]).date(), r.stage, r.reason)
        counts[k] += 1
        sample[k] = min(sample.get(k, (r.partition, r.offset)), (r.partition, r.offset))
    got = {(r.day, r.stage, r.reason): (r.records, r.sample_partition, r.sample_offset)
           for r in live.stream_reject_monitor(spark, d).collect()}
    assert got == {k: (c, *sample[k]) for k, c in counts.items()}


def test_feed_poll_health(spark, env):
    d, _ = env
    outcome = {r.poll_id: r.outcome for r in ingest.commentary_payload_scan(spark, d).collect()}
    per = defaultdict(list)
    for p in common.polls(spark, d).collect():
        per[p.match_id].append(p)
    expected = {}
    for m, ps in per.items():
        c = Counter(outcome[p.poll_id] for p in ps)
        ok = sorted((p.polled_at, p.poll_id) for p in ps if outcome[p.poll_id] == "ok")
        gap = max(((b[0] - a[0]).total_seconds() for a, b in zip(ok, ok[1:])), default=None)
        expected[m] = (len(ps), c["ok"], c["empty"], c["malformed"], c["http_error"], c["transport_error"],
                       naive(min(p.polled_at for p in ps)), naive(max(p.polled_at for p in ps)), gap)
    got = {r.match_id: (r.polls, r.ok_polls, r.empty_polls, r.malformed_polls, r.http_errors, r.transport_errors,
                        naive(r.first_poll_at), naive(r.last_poll_at), r.max_ok_gap_seconds)
           for r in quality.feed_poll_health(spark, d).collect()}
    assert got == expected


def test_event_consistency(spark, env):
    d, acc = env
    expected = Counter()
    for r, e in acc:
        eid = f"{e['match_id']}:{e['innings']}:{repr(float(e['over']))}:{e['ball']}"
        checks = (e["event_id"] == eid, bool(e["is_boundary"]) == (e["runs"] in (4, 6)),
                  bool(e["is_dot"]) == (e["runs"] == 0))
        if not all(checks):
            expected[(r.partition, r.offset, e["event_id"], e["match_id"], *checks)] += 1
    got = Counter(tuple(r) for r in quality.event_consistency_audit(spark, d).collect())
    assert got == expected
