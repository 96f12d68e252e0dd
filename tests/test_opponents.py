"""Opponent-adjusted ratings against a direct solution of the whole system."""

from collections import Counter

import numpy as np
import pytest

from creaseline.operators.opponents import opponent_adjusted_ratings
from creaseline.plans import common, players
from pyref import FALLBACK, PLACEHOLDERS, player_key


def solved(pairs):
    """pairs: {(batter, bowler): (balls, runs)} -> {(role, key): (balls, raw rating, rating)}"""
    batters, bowlers = (sorted({p[i] for p in pairs}) for i in (0, 1))
    at = {("batter", k): i for i, k in enumerate(batters)} | {("bowler", k): len(batters) + i for i, k in enumerate(bowlers)}
    mean = sum(r for _, r in pairs.values()) / sum(n for n, _ in pairs.values())
    left, right, balls, runs = 100.0 * np.eye(len(at)), np.zeros(len(at)), Counter(), Counter()
    for (batter, bowler), (n, r) in pairs.items():
        i, j = at["batter", batter], at["bowler", bowler]
        # A ball's error is runs - mean - b + w.
        left[i, i] += n
        left[j, j] += n
        left[i, j] -= n
        left[j, i] -= n
        right[i] += r - n * mean
        right[j] -= r - n * mean
        for key in (("batter", batter), ("bowler", bowler)):
            balls[key] += n
            runs[key] += r
    values = np.linalg.solve(left, right)
    return {k: (balls[k], 100 * runs[k] / balls[k], 100 * (mean + (values[i] if k[0] == "batter" else -values[i]))) for k, i in at.items()}


def compare(got, expected):
    assert {(r.role, r.name_key): r.balls for r in got} == {k: v[0] for k, v in expected.items()}
    for r in got:
        assert (r.raw_rating, r.rating) == pytest.approx(expected[r.role, r.name_key][1:], rel=1e-6)


def test_ratings_equal_a_direct_solution(spark, data_root):
    tables, pairs = f"{data_root}/sf0.01", {}
    for b in common.balls(spark, tables).collect():
        if b.match_id != FALLBACK and b.batsman is not None and b.bowler is not None and not {b.batsman, b.bowler} & PLACEHOLDERS:
            key = player_key(b.batsman), player_key(b.bowler)
            if all(key):
                n, r = pairs.get(key, (0, 0))
                pairs[key] = n + 1, r + b.runs
    compare(players.opponent_adjusted_player_ratings(spark, tables).collect(), solved(pairs))


def test_players_with_very_many_balls(spark):
    """Made-up pairs: two players who met a million times beside some who hardly played."""
    pairs = {("a", "x"): (1_000_000, 1_500_000), ("a", "y"): (3, 0), ("b", "x"): (500, 900), ("b", "y"): (1, 6), ("c", "z"): (40_000, 30_000)}
    rows = [(*k, *v) for k, v in pairs.items()]
    table = spark.createDataFrame(rows, "batter_key string, bowler_key string, balls long, runs long")
    compare(opponent_adjusted_ratings(table).collect(), solved(pairs))
    assert opponent_adjusted_ratings(table.limit(0)).isEmpty()
