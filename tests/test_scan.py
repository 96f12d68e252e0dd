"""The skew-safe ordered scan equals a plain window, hot group included."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from creaseline.operators.scan import ordered_scan


def test_matches_plain_window(spark):
    rng = random.Random(7)
    rows = [("hot" if rng.random() < 0.5 else f"g{rng.randint(0, 30)}", i, rng.randint(-3, 6)) for i in range(4000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, k long, v int")
    got = ordered_scan(df, ["g"], ["k"], sums=["v"], previous=["v"], maxes=["v"], slices=9)
    w = Window.partitionBy("g").orderBy("k")
    exp = df.select("*", F.row_number().over(w).alias("position"),
                    F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_v"),
                    F.lag("v").over(w).alias("prev_v"),
                    F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_max_v"))
    cols = ["g", "k", "v", "position", "cum_v", "prev_v", "prev_max_v"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, exp.select(*cols).collect()))


def test_hot_group_spans_several_slices(spark):
    df = spark.range(0, 5000).select(F.lit("hot").alias("g"), F.col("id").alias("k"), F.lit(1).alias("v"))
    got = ordered_scan(df, ["g"], ["k"], sums=["v"], slices=8)
    assert got.filter(F.col("position") != F.col("k") + 1).count() == 0
    assert got.filter(F.col("cum_v") != F.col("position")).count() == 0
