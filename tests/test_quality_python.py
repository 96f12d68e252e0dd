"""Quality jobs against plain-Python versions over the same tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyref import accepted_records, decode

from creaseline.plans import common, quality

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def env(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    msgs = common.messages(spark, d)
    return d, msgs, accepted_records(spark, msgs)


def naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def hour(ts):
    return naive(ts).replace(minute=0, second=0, microsecond=0)


def test_duplicate_audit(spark, env):
    d, msgs, acc = env
    stored = {r.event_id for r in common.stored_balls(spark, d).select("event_id").collect()}
    groups = defaultdict(list)
    for r, e in acc:
        groups[e["event_id"]].append((r, e))
    expected = {}
    for eid, rows in groups.items():
        if len(rows) < 2:
            continue
        first = min(rows, key=lambda re: (re[0].timestamp, re[0].partition, re[0].offset))
        outcomes = {(e["runs"], bool(e["is_wicket"]), bool(e["is_boundary"]), bool(e["is_dot"])) for _, e in rows}
        expected[eid] = (first[1]["match_id"], len(rows), len({(r.partition, r.offset) for r, _ in rows}),
                         len({bytes(r.value) for r, _ in rows}), len(outcomes) > 1, eid in stored,
                         naive(first[0].timestamp))
    got = {r.event_id: (r.match_id, r.copies, r.distinct_offsets, r.distinct_values, r.outcome_changed,
                        r.already_stored, naive(r.first_arrival))
           for r in quality.message_duplicate_audit(spark, d).collect()}
    assert got == expected


def test_late_ball_corrections(spark, env):
    d, msgs, acc = env
    seen = defaultdict(dict)
    for s in common.stored_balls(spark, d).collect():
        seen[s.event_id][(s.runs, s.is_wicket, s.is_boundary, s.is_dot)] = ((0, None, None, None), None, True)
    for r, e in acc:
        o = (e["runs"], bool(e["is_wicket"]), bool(e["is_boundary"]), bool(e["is_dot"]))
        key = (1, r.timestamp, r.partition, r.offset)
        cur = seen[e["event_id"]].get(o)
        if cur is None:
            seen[e["event_id"]][o] = (key, r.timestamp, False)
        else:
            first = min(cur[0], key, key=lambda k: (k[0], k[1] or dt.datetime.min.replace(tzinfo=UTC), k[2] or 0,
                                                    k[3] or 0))
            first_seen = r.timestamp if cur[1] is None else min(cur[1], r.timestamp)
            seen[e["event_id"]][o] = (first, first_seen, cur[2])
    expected = set()
    for eid, outs in seen.items():
        if len(outs) < 2:
            continue
        kept = min(outs.items(), key=lambda kv: (kv[1][0][0], kv[1][0][1] or dt.datetime.min.replace(tzinfo=UTC),
                                                 kv[1][0][2] or 0, kv[1][0][3] or 0))[0]
        for o, (_, first_seen, is_stored) in outs.items():
            expected.add((eid, *o, None if is_stored else naive(first_seen), o == kept))
    got = {(r.event_id, r.runs, r.is_wicket, r.is_boundary, r.is_dot,
            None if r.first_seen is None else naive(r.first_seen), r.kept)
           for r in quality.late_ball_corrections(spark, d).collect()}
    assert got == expected


def test_lateness_profile(spark, env):
    d, msgs, acc = env
    agg = defaultdict(lambda: [0, None, 0, 0])
    for r, e in acc:
        lag = int(round(r.timestamp.timestamp() * 1e6)) // 1000 - e["timestamp"]
        a = agg[hour(r.timestamp)]
        a[0] += 1
        a[1] = lag if a[1] is None else max(a[1], lag)
        a[2] += lag > 600000
        a[3] += lag < 0
    got = {naive(r.hour): [r.messages, r.max_lag_ms, r.late_messages, r.negative_lags]
           for r in quality.message_lateness_profile(spark, d).collect()}
    assert got == dict(agg)


def test_partition_key_skew(spark, env):
    d, msgs, acc = env
    rows = msgs.collect()
    total = len(rows)
    per_part = Counter(r.partition for r in rows)
    groups = defaultdict(list)
    for r in rows:
        k = None if r.key is None else bytes(r.key).decode("utf-8", "replace")
        groups[(r.partition, k)].append(r.offset)
    expected = {k: (len(v), len(v) / total, len(v) / per_part[k[0]], min(v), max(v)) for k, v in groups.items()}
    got = {(r.partition, r.key_text): (r.records, r.share, r.partition_share, r.min_offset, r.max_offset)
           for r in quality.partition_key_skew(spark, d).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        g = got[k]
        assert g[0] == v[0] and g[3:] == v[3:]
        assert abs(g[1] - v[1]) < 1e-12 and abs(g[2] - v[2]) < 1e-12


def test_ingest_volume(spark, env):
    d, msgs, acc = env
    accepted_keys = Counter((r.partition, r.offset) for r, _ in acc)
    vol = defaultdict(lambda: [0, 0, 0, set(), 0, 0])
    for r in msgs.collect():
        v = vol[hour(r.timestamp)]
        v[0] += 1
        if accepted_keys.get((r.partition, r.offset)):
            e = decode(r.value)
            v[1] += 1
            v[3].add(e["match_id"])
        else:
            v[2] += 1
    ok_polls = {r.poll_id for r in quality.scan_polls(common.polls(spark, d)).filter("outcome = 'ok'").collect()}
    for p in common.polls(spark, d).collect():
        v = vol[hour(p.polled_at)]
        v[4] += 1
        v[5] += p.poll_id in ok_polls
    expected = {h: (v[0], v[1], v[2], len(v[3]), v[4], v[5]) for h, v in vol.items()}
    got = {naive(r.hour): (r.records, r.accepted, r.rejected, r.distinct_matches, r.polls, r.ok_polls)
           for r in quality.ingest_volume_by_hour(spark, d).collect()}
    assert got == expected


def test_stale_report(spark, env):
    d, msgs, acc = env
    newest, after = {}, Counter()
    docs = {r.match_id: r.last_updated for r in common.documents(spark, d).collect()}
    for b in common.balls(spark, d).collect():
        if b.match_id in docs:
            newest[b.match_id] = max(newest.get(b.match_id, b.timestamp), b.timestamp)
            after[b.match_id] += b.timestamp > docs[b.match_id]
    expected = {m: (naive(docs[m]), naive(t), after[m]) for m, t in newest.items() if docs[m] < t}
    got = {r.match_id: (naive(r.last_updated), naive(r.newest_ball_at), r.balls_after)
           for r in quality.stale_analytics_report(spark, d).collect()}
    assert got == expected
