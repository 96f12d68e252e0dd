"""Entry normalization against plain Python."""

import json

import pytest

from creaseline.plans import common, ingest

def to_int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int, float)):
        return int(v)
    if isinstance(v, str):
        return int(v)
    raise ValueError


def to_float(v):
    if isinstance(v, bool):
        raise ValueError
    if isinstance(v, (int, float, str)):
        return float(v)
    raise ValueError


def to_flag(v):
    if v is None:
        return False
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return v != 0
    if isinstance(v, str) and v.lower() in ("true", "false"):
        return v.lower() == "true"
    raise ValueError


def normalize(poll_id, match_id, polled_ms, entry):
    out = {}
    for key, col, fn, default in [("overNumber", "over", to_float, 0.0), ("runs", "runs", to_int, 0),
                                  ("isWicket", "is_wicket", to_flag, False), ("inningsId", "innings", to_int, 1),
                                  ("ballNbr", "ball", to_int, 0)]:
        try:
            out[col] = fn(entry[key]) if key in entry else default
        except (ValueError, TypeError):
            return (poll_id, f"uncoercible {key}", None)
    names = [entry.get(k) if entry.get(k) is not None else d
             for k, d in [("batsmanName", "Unknown Batter"), ("bowlerName", "Unknown Bowler")]]
    eid = f"{match_id}:{out['innings']}:{repr(float(out['over']))}:{out['ball']}"
    return (poll_id, "ok", (eid, out["innings"], out["over"], out["ball"], names[0], names[1], out["runs"],
                            out["is_wicket"], out["runs"] in (4, 6), out["runs"] == 0, polled_ms))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_normalization_matches_python(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    expected = set()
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
        expected.add(normalize(r.poll_id, r.match_id, ms, entry if isinstance(entry, dict) else {}))
    got = set()
    for r in ingest.normalize_ball_event(spark, d).collect():
        event = None if r.reason != "ok" else (r.event_id, r.innings, r.over, r.ball, r.batsman, r.bowler, r.runs,
                                               r.is_wicket, r.is_boundary, r.is_dot, r.timestamp)
        got.add((r.poll_id, r.reason, event))
    assert got == expected
