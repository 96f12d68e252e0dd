"""Runs that a side can still expect, by balls left and wickets lost.

The table is worked out backwards from the last ball: what a state is worth follows from the runs and
wickets that balls in that state brought, and from the states that the next ball can lead to.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WICKETS = 10
#: Balls of average outcome added to each state, so that rare states lean on the whole.
PRIOR = 50
RESOURCES = "overs_per_side int, balls_left int, wickets_lost int, expected_runs double"


def _worth(cells: pd.DataFrame) -> pd.DataFrame:
    """The table of one innings length from its totals by state: at most a row for each ball and wicket."""
    overs = int(cells["overs_per_side"].iloc[0])
    live = cells[(cells["balls_left"] > 0) & (cells["wickets_lost"] < WICKETS)]
    balls = live["balls"].sum()
    if not balls:
        return pd.DataFrame([], columns=["overs_per_side", "balls_left", "wickets_lost", "expected_runs"])
    runs_per_ball, wickets_per_ball = live["runs"].sum() / balls, live["wickets"].sum() / balls
    seen = {(c.balls_left, c.wickets_lost): (c.balls, c.runs, c.wickets) for c in live.itertuples(index=False)}
    worth, rows = [0.0] * (WICKETS + 1), [(overs, 0, w, 0.0) for w in range(WICKETS + 1)]
    for left in range(1, 6 * overs + 1):
        now = [0.0] * (WICKETS + 1)
        for lost in range(WICKETS):
            n, runs, wickets = seen.get((left, lost), (0, 0, 0))
            out = (wickets + PRIOR * wickets_per_ball) / (n + PRIOR)
            now[lost] = (runs + PRIOR * runs_per_ball) / (n + PRIOR) + out * worth[lost + 1] + (1 - out) * worth[lost]
        worth = now
        rows += [(overs, left, lost, now[lost]) for lost in range(WICKETS + 1)]
    return pd.DataFrame(rows, columns=["overs_per_side", "balls_left", "wickets_lost", "expected_runs"])


def resource_table(balls: DataFrame) -> DataFrame:
    """Expected runs by overs_per_side, balls_left and wickets_lost, from balls with the state they were bowled in."""
    cells = balls.groupBy("overs_per_side", "balls_left", "wickets_lost").agg(
        F.count("*").alias("balls"), F.sum("runs").cast("long").alias("runs"), F.count_if("is_wicket").alias("wickets"))
    return cells.groupBy("overs_per_side").applyInPandas(_worth, RESOURCES)
