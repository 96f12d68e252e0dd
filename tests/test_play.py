"""Turning points against a plain loop and patterns against Python's regular expressions, in one piece and in many."""

import re
from itertools import groupby

import pytest

from creaseline.operators.patterns import Automaton
from creaseline.plans import common, play


def innings_of(spark, tables):
    rows = common.balls(spark, tables).select("match_id", "innings", "over", "ball", "event_id", "runs", "is_wicket", "is_boundary", "is_dot").collect()
    rows.sort(key=lambda b: (b.match_id, b.innings, b.over, b.ball, b.event_id))
    return [(key, list(balls)) for key, balls in groupby(rows, key=lambda b: (b.match_id, b.innings))]


@pytest.mark.parametrize("piece", [play.PIECE, 5])
def test_turning_points(spark, data_root, piece):
    tables, expected = f"{data_root}/sf0.01", set()
    for key, balls in innings_of(spark, tables):
        up = down = 0
        for i, b in enumerate(balls, 1):
            up_from, down_from = up_from if up else i, down_from if down else i
            x = 4 * b.is_boundary - 6 * b.is_wicket
            up, down = max(0, up + x - 1), max(0, down - x - 1)
            if max(up, down) >= 9:
                expected.add((b.event_id, *key, i, "rising" if up >= 9 else "falling", up_from if up >= 9 else down_from))
                up = down = 0
    got = play.momentum_turning_points(spark, tables, piece).collect()
    assert len(got) == len(expected) > 50 and {tuple(r) for r in got} == expected


@pytest.mark.parametrize("piece", [play.PIECE, 7])
def test_patterns(spark, data_root, piece):
    tables, expected = f"{data_root}/sf0.001", set()
    patterns = {**play.PATTERNS, "quiet": "W(D|R)*W", "any": ".[^WB]{3,}B|WW"}
    for key, balls in innings_of(spark, tables):
        text = "".join("W" if b.is_wicket else "B" if b.is_boundary else "D" if b.is_dot else "R" for b in balls)
        for name, pattern in patterns.items():
            for end in range(1, len(text) + 1):
                start = next((s for s in range(end - 1, max(end - 150, -1), -1) if re.fullmatch(pattern, text[s:end])), None)
                if start is not None:
                    expected.add((name, *key, balls[start].event_id, balls[end - 1].event_id, end - start, sum(b.runs for b in balls[start:end])))
    got = play.ball_pattern_search(spark, tables, patterns, piece).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert {r.pattern for r in got} >= {"quiet", "any", "onslaught"}


def test_other_expressions_are_refused():
    with pytest.raises(ValueError):
        Automaton("W(?=B)")
