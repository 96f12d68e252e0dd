"""Plain-Python readings of the tables, used as independent references in tests."""

import json
import unicodedata
from collections import defaultdict

FIELDS = ["event_id", "match_id", "innings", "over", "ball", "batsman", "bowler", "runs", "is_wicket",
          "is_boundary", "is_dot", "delivery_type", "timestamp"]
INTS = {"innings": 2**31, "ball": 2**31, "runs": 2**31, "timestamp": 2**63}
PLACEHOLDERS = {"Unknown Batter", "Unknown Bowler"}
FALLBACK = "mock-live-0"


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
        out[f] = (float(v) if f == "over" else v) if ok else None
    return out


def accepted(e):
    if e is None or any(e[f] is None for f in ["event_id", "match_id", "innings", "over", "ball", "runs",
                                                 "timestamp"]):
        return False
    return (bool(e["match_id"].strip()) and e["innings"] > 0 and e["ball"] >= 0 and e["runs"] >= 0
            and e["timestamp"] > 0)


def accepted_records(spark, messages):
    """(record, event) for every accepted topic record."""
    out = []
    for r in messages.collect():
        e = decode(r.value)
        if accepted(e):
            out.append((r, e))
    return out


def player_key(name):
    return " ".join(unicodedata.normalize("NFC", name).casefold().split())


def team_key(name):
    return " ".join(name.casefold().split())


def latest_info(spark, match_info):
    info = {}
    for r in match_info.collect():
        if r.match_id not in info or r.updated_at > info[r.match_id].updated_at:
            info[r.match_id] = r
    return info


def fmt(s):
    u = s.strip().upper()
    return {"T20I": "T20", "ONE-DAY": "ODI"}.get(u, u)


def innings_totals(balls):
    t = defaultdict(lambda: {"runs": 0, "wickets": 0, "balls": 0})
    for b in balls:
        x = t[(b.match_id, b.innings)]
        x["runs"] += b.runs
        x["wickets"] += bool(b.is_wicket)
        x["balls"] += 1
    return t
