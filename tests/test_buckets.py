"""Bucketed tables: stored rows stay where they are, and reruns add nothing."""

import uuid

import pytest

from creaseline.operators.buckets import append_new_balls, ball_table, unstored_balls
from creaseline.plans import common, store


@pytest.fixture()
def name(spark):
    """A new table name; joins may not broadcast, as with large tables."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield f"t{uuid.uuid4().hex}"
    for k, v in before.items():
        spark.conf.set(k, v)


def moved(plan):
    """Whether rows of a bucketed scan pass an exchange in a plan, read from the scan upwards by depth."""
    lines = plan.splitlines()
    depth = [len(x) - len(x.lstrip(" :+-")) for x in lines]
    scans = [i for i, x in enumerate(lines) if "FileScan" in x and "Bucketed: true" in x]
    assert scans
    for i in scans:
        at = depth[i]
        for j in range(i - 1, -1, -1):
            if depth[j] < at:
                at = depth[j]
                if "Join" in lines[j]:
                    break
                if "Exchange" in lines[j]:
                    return True
    return False


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_new_balls_join_a_store_that_stays_in_place(spark, small_tables, tmp_path, name):
    table, messages = ball_table(name, f"{tmp_path}/balls", 8), common.messages(spark, small_tables)
    table.append(common.stored_balls(spark, small_tables))
    assert not moved(plan_of(unstored_balls(spark, table, messages, 7)))
    for batch_id in (7, 7, 8):
        append_new_balls(spark, table, messages, batch_id)
    got, expected = table.open(spark), store.ball_store_backfill(spark, small_tables, batch_id=7)
    assert got.exceptAll(expected).isEmpty() and got.count() == expected.count()
