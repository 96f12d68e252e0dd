"""Hard negatives against a plain search. All vectors are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from creaseline.llm import hard_negatives
from creaseline.llm.hard_negatives import hard_negatives as mined

SCHEMA = "vec_id long, embedding array<float>, label int, id string, block int, vector int"


def made_up_vectors(count, size=12):
    """Clusters around a few centres with labels that often disagree, ties, and rows that can't take part."""
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    rows = [(i, [round(x + draw.gauss(0, 0.3), 1) for x in draw.choice(centres)], draw.randrange(3)) for i in range(count)]
    rows += [(count, rows[0][1], 0), (count + 1, rows[0][1], 1), (count + 2, None, 1), (count + 3, rows[1][1], None), (None, rows[1][1], 1)]
    rows += [(count + 4, [math.nan] * size, 1), (count + 5, [math.inf] * size, 1), (count + 6, [None] * size, 1), (count + 7, [1.0], 1), (count + 8, [], 1)]
    return [(*r, "x", 1, 2) for r in rows]


def plain(rows, positives=5, negatives=3):
    fit = [r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = {r[0]: [math.floor(256 * x) for x in r[1]] for r in fit}
    found = set()
    for a in (r for r in fit if r[0] % 10 == 0):
        score = {r[0]: sum(x * y for x, y in zip(whole[a[0]], whole[r[0]], strict=True)) for r in fit if len(r[1]) == len(a[1])}
        near = sorted((r for r in fit if r[0] in score and r[0] != a[0]), key=lambda r: (-score[r[0]], r[0]))
        for p in [r for r in near if r[2] == a[2]][:positives]:
            good = [r for r in near if r[2] != a[2] and 50 * score[p[0]] <= 100 * score[r[0]] <= 95 * score[p[0]]]
            found |= {(a[0], p[0], k + 1, n[0], score[p[0]], score[n[0]]) for k, n in enumerate(good[:negatives])}
    return found


@pytest.mark.parametrize("block", [4096, 37])
def test_against_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    # Floats of 32 bits are read back first, so that both searches see the same numbers.
    table = spark.createDataFrame(made_up_vectors(300), SCHEMA)
    got = mined(table.union(table.limit(5)), F.col("vec_id") % 10 == 0).collect()
    expected = plain([tuple(r) for r in table.collect()])
    assert len(expected) > 100 and len(got) == len(expected) and set(map(tuple, got)) == expected


def test_empty_table(spark):
    assert mined(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).isEmpty()
