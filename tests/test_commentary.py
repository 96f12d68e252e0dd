"""The stitched commentary against plain Python."""

import json
from datetime import datetime

import pytest

from creaseline.plans import commentary, common
from test_producer_python import normalize

LAST = 253402300799999


def expected_log(rows):
    first = {}
    for r in sorted(rows, key=lambda r: (r.polled_at, r.poll_id)):
        try:
            body = json.loads(r.body) if r.http_status and 200 <= r.http_status <= 299 and r.body else {}
        except ValueError:
            continue
        entries = body.get("commentaryList") if isinstance(body, dict) else None
        for entry in entries if isinstance(entries, list) else []:
            if not isinstance(entry, dict):
                continue
            text, at = entry.get("commText"), entry.get("timestamp")
            if not isinstance(text, str) or not text.strip() or isinstance(at, bool) or not isinstance(at, (int, float)) or at != int(at) or not 1 <= at <= LAST:
                continue
            keys = {k: entry[k] for k in ("inningsId", "overNumber", "ballNbr") if k in entry}
            event = normalize(r.poll_id, r.match_id, 1, keys)[2] if len(keys) == 3 else None
            first.setdefault((r.match_id, int(at), text), (event and event[0], r.poll_id))
    log, position = [], {}
    for (match_id, at, text), rest in sorted(first.items(), key=lambda line: line[0]):
        position[match_id] = position.get(match_id, 0) + 1
        log.append((match_id, position[match_id], at, text, *rest))
    return log


def found(log):
    return sorted((r.match_id, r.position, round(r.said_at.timestamp() * 1000), r.text, r.event_id, r.first_poll_id) for r in log.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_log_of_landed_polls(spark, data_root, scale):
    polls = common.polls(spark, f"{data_root}/{scale}")
    expected = expected_log(polls.collect())
    assert found(commentary.commentary_log(polls)) == expected and expected
    assert found(commentary.commentary_log(polls.unionByName(polls))) == expected


def test_odd_lines(spark):
    """Lines made up for this test: repeated, reordered, without a ball, and with times and texts of the wrong kind."""
    ball = {"inningsId": "1", "overNumber": 3, "ballNbr": 18.0}
    early = [{"commText": "Four!", "timestamp": 2000, **ball}, {"commText": "\u00e9nd of over", "timestamp": 1000}]
    late = [{"commText": "four!", "timestamp": 2000}, {"commText": "Four!", "timestamp": 2000.0}, {"commText": " ", "timestamp": 5},
            {"commText": "no time"}, {"commText": "text time", "timestamp": "2000"}, {"commText": "half", "timestamp": 1.5}, {"commText": 4, "timestamp": 5},
            {"commText": "true", "timestamp": True}, {"commText": "too late", "timestamp": LAST + 1}, {"commText": "last", "timestamp": LAST, **ball, "ballNbr": None},
            {"commText": "zero", "timestamp": 0}, {"commText": "power", "timestamp": 3e3}, "text", None, [1]]
    rows = [(2, "m", datetime(2026, 1, 2), 200, json.dumps({"commentaryList": late})),
            (1, "m", datetime(2026, 1, 3), 200, json.dumps({"commentaryList": late + early})),
            (3, "m", datetime(2026, 1, 1), 200, json.dumps({"commentaryList": early}, ensure_ascii=False)),
            (4, "n", datetime(2026, 1, 1), 500, json.dumps({"commentaryList": early})), (5, "n", datetime(2026, 1, 1), None, None)]
    polls = spark.createDataFrame(rows, "poll_id long, match_id string, polled_at timestamp, http_status int, body string")
    expected = [("m", 1, 1000, "\u00e9nd of over", None, 3), ("m", 2, 2000, "Four!", "m:1:3.0:18", 3), ("m", 3, 2000, "four!", None, 2),
                ("m", 4, 3000, "power", None, 2), ("m", 5, LAST, "last", None, 2)]
    assert found(commentary.commentary_log(polls)) == expected == expected_log(polls.collect())
    assert commentary.commentary_log(polls.limit(0)).isEmpty()
