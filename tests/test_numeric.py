"""round_exact must equal Python's round on the exact double, ties to even."""

from pyspark.sql import functions as F

from creaseline.functions.numeric import overs_notation, round_exact


def test_run_rate_rounding_matches_python(spark):
    # Every (runs, balls) pair for runs 0..300 and balls 1..120, from one range.
    pairs = spark.range(0, 301 * 120).select((F.col("id") / 120).cast("long").alias("runs"),
                                             (F.col("id") % 120 + 1).alias("balls"))
    df = pairs.select("runs", "balls", (F.col("runs").cast("double") / (F.col("balls") / F.lit(6.0))).alias("x"))
    got = df.select("runs", "balls", "x", round_exact("x", 2).alias("r")).collect()
    bad = [(r.runs, r.balls) for r in got if round(r.x, 2) != r.r]
    assert bad == []


def test_rounding_ties_and_other_scales(spark):
    values = [0.125, 0.375, 2.675, 1.005, 0.5, 1.5, 2.5, 0.0001, 0.12345, 12.25, 99.995, 100.0, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for n in (1, 2, 4):
        got = [r[0] for r in df.select(round_exact("x", n)).collect()]
        assert got == [round(v, n) for v in values]


def test_known_rounding_traps(spark):
    df = spark.createDataFrame([(1, 48), (1, 80), (3, 80)], "runs int, balls int")
    got = [r[0] for r in df.select(round_exact(F.col("runs") / (F.col("balls") / F.lit(6.0)), 2)).collect()]
    assert got == [0.12, 0.07, 0.22]


def test_overs_notation(spark):
    df = spark.createDataFrame([(0,), (5,), (6,), (20,), (120,)], "b long")
    assert [r[0] for r in df.select(overs_notation("b")).collect()] == [0.0, 0.5, 1.0, 3.2, 20.0]
