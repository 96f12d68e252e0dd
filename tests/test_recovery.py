"""Recovered balls against plain Python, and that a second run finds nothing."""

import json
import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creaseline.operators.store import read_current_batches
from creaseline.plans import common, recovery
from creaseline.schemas import MESSAGE
from creaseline.sources.feed import plain_decimal
from pyref import FIELDS, INTS, accepted, accepted_records, decode
from test_producer_python import normalize


def valid(match_id, event):
    """The producer's range rules on the values of a normalized event."""
    return bool(match_id.strip()) and event[1] > 0 and event[3] >= 0 and event[6] >= 0 and event[10] > 0


def expected_missed(spark, tables):
    known = {r.event_id for r in common.stored_balls(spark, tables).collect()}
    known |= {e["event_id"] for _, e in accepted_records(spark, common.messages(spark, tables))}
    published, seen = set(), {}
    for r in sorted(common.polls(spark, tables).collect(), key=lambda r: (r.polled_at, r.poll_id)):
        try:
            entries = json.loads(r.body)["commentaryList"] if r.http_status and 200 <= r.http_status <= 299 and r.body else None
        except (ValueError, KeyError, TypeError):
            continue
        for i, entry in enumerate(entries if isinstance(entries, list) else []):
            fields = entry if isinstance(entry, dict) else {}
            event = normalize(r.poll_id, r.match_id, round(r.polled_at.timestamp() * 1e6) // 1000, fields)[2]
            if event and valid(r.match_id, event):
                if i == 0:
                    published.add(event[0])
                if {"inningsId", "overNumber", "ballNbr"} <= fields.keys():
                    seen.setdefault(event[0], (r.poll_id, event[0], r.match_id, *event[1:10], "legal", event[10]))
    return {row for key, row in seen.items() if key not in published | known}


def land(spark, records, messages, folder, tables):
    """The landed tables with more records at the end of the topic."""
    more = records.select("key", "value", "topic", F.lit(99).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                          F.lit(datetime(2027, 1, 1)).alias("timestamp"), F.lit(0).alias("timestampType"))
    messages.unionByName(more).write.parquet(f"{folder}/ball_messages.parquet")
    for name in ("ball_events", "feed_polls"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_missed_balls(spark, data_root, tmp_path, scale):
    tables = f"{data_root}/{scale}"
    got = recovery.missed_ball_recovery(spark, tables).collect()
    expected = expected_missed(spark, tables)
    assert len(got) == len(expected) > 0 and {tuple(r) for r in got} == expected
    records = spark.read.parquet(recovery.publish_missed_balls(spark, tables, f"{tmp_path}/topic", 1))
    after = land(spark, records, common.messages(spark, tables), tmp_path / "after", tables)
    assert recovery.missed_ball_recovery(spark, after).isEmpty()


def mend(event, value):
    """Event with wrongly typed values mended, from its decoded fields and the JSON object."""
    out = dict(event)
    for f in FIELDS:
        v = value.get(f)
        if out[f] is not None or v is None:
            continue
        if f in INTS or f == "over":
            if isinstance(v, str) and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*", v):
                v = float(v) if "." in v or f == "over" else int(v)
            if isinstance(v, (int, float)) and not isinstance(v, bool) and (f == "over" or v == int(v) and -INTS[f] <= v < INTS[f]):
                out[f] = float(v) if f == "over" else int(v)
        elif f.startswith("is_") and isinstance(v, str) and v.lower() in ("true", "false"):
            out[f] = v.lower() == "true"
    return out


def expected_recovered(spark, tables):
    known = {r.event_id for r in common.stored_balls(spark, tables).collect()}
    found = {}
    for r in sorted(common.messages(spark, tables).collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        event = decode(r.value)
        if accepted(event):
            known.add(event["event_id"])
        elif event is not None:
            event = mend(event, json.loads(r.value.decode("utf-8", "replace")))
            if accepted(event):
                found.setdefault(event["event_id"], event)
    return {k: tuple(bool(e[f]) if f.startswith("is_") else e[f] for f in FIELDS) for k, e in found.items() if k not in known}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejected_events(spark, data_root, tmp_path, scale):
    tables = f"{data_root}/{scale}"
    rows = recovery.rejected_event_recovery(spark, tables)
    got = {r.event_id: tuple(r[f] for f in FIELDS) for r in rows.withColumn("timestamp", F.unix_millis("timestamp")).collect()}
    assert got == expected_recovered(spark, tables) and got
    assert rows.filter("was_reason is null or was_reason = 'ok'").isEmpty()
    for _ in range(2):
        recovery.recover_rejected(spark, tables, f"{tmp_path}/balls", f"{tmp_path}/quarantine", 5)
    recovery.recover_rejected(spark, tables, f"{tmp_path}/balls", f"{tmp_path}/quarantine", 6)
    assert read_current_batches(spark, f"{tmp_path}/balls").count() == len(got)
    states = {r.state: r for r in read_current_batches(spark, f"{tmp_path}/quarantine").groupBy("state").agg(F.count_if(F.col("reason") == "ok").alias("ok"), F.count("*").alias("n")).collect()}
    assert states["mended"].ok == states["mended"].n and states["beyond repair"].ok == 0


def test_only_types_are_mended(spark):
    """Values made up for the test, each in place of one field of a good event."""
    good = {"event_id": "m:1:1.1:1", "match_id": "m", "innings": 1, "over": 1.1, "ball": 1, "batsman": "A", "bowler": "B", "runs": 4,
            "is_wicket": False, "is_boundary": True, "is_dot": False, "delivery_type": "legal", "timestamp": 1_700_000_000_000}
    cases = [("runs", "4", 4), ("runs", " 4.0 ", 4), ("runs", 4.0, 4), ("runs", 4.5, None), ("runs", "4.5", None), ("runs", True, None), ("runs", "4e0", None),
             ("runs", 2**31, None), ("runs", "-1", None), ("runs", "", None), ("over", " 1.10 ", 1.1), ("over", "x", None), ("over", True, None),
             ("timestamp", 1.7e12, 1_700_000_000_000), ("timestamp", "1700000000001", 1_700_000_000_001), ("innings", [1], None), ("match_id", " ", None)]
    rows = [(None, json.dumps({**good, f: v, "event_id": f"e{i}"}).encode(), "t", 0, i, datetime(2026, 1, 1), 0) for i, (f, v, _) in enumerate(cases)]
    rows.append((None, b"[1]", "t", 0, 99, datetime(2026, 1, 1), 0))
    read = {r.offset: r for r in recovery.mended_records(spark.createDataFrame(rows, MESSAGE)).collect()}
    assert len(read) == len(cases)
    assert [read[i][f] if read[i].reason == "ok" else None for i, (f, _, _) in enumerate(cases)] == [wanted for _, _, wanted in cases]


def test_plain_decimals(spark):
    numbers = [12.0, 12.3, 0.00012345678901234567, 1e-20, -1.5e-7, 1e7, 1.2345678e9, 12345678.9, 1e22, 0.1, 0.0, 123456789012345680.0]
    got = spark.createDataFrame([(x,) for x in numbers], "x double").select(plain_decimal(F.col("x")).alias("s")).collect()
    expected = [format(Decimal(repr(x)), "f") for x in numbers]
    assert [r.s for r in got] == [x if "." in x else f"{x}.0" for x in expected]
