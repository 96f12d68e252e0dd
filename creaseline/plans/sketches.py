"""Approximate jobs: distinct players, score quantiles and hot topic keys,
cheap enough to run over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.operators import innings as inn
from creaseline.plans import common
from creaseline.plans.matches import current_matches, innings_runs
from creaseline.plans.players import keyed_balls, series_of_matches
from creaseline.sources.topic import value_text

# Rank error of percentile_approx is at most n / ACCURACY.
ACCURACY = 10000


def approx_distinct_players_by_series(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct batter and bowler keys per series (HyperLogLog++)."""
    keyed = keyed_balls(common.balls_for_reuse(spark, tables_dir)).join(series_of_matches(spark, tables_dir),
                                                                         "match_id")
    return keyed.groupBy("series").agg(
        F.approx_count_distinct("batter_key", rsd).alias("batters"),
        F.approx_count_distinct("bowler_key", rsd).alias("bowlers"))


def _formats(spark, tables_dir):
    return current_matches(common.match_info(spark, tables_dir)).select(
        "match_id", F.col("match_format").alias("format"))


def approx_first_innings_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile first-innings totals per format."""
    first = innings_runs(common.balls(spark, tables_dir)).filter(F.col("innings") == 1)
    j = first.join(_formats(spark, tables_dir), "match_id")
    q = j.groupBy("format").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("runs", [0.1, 0.5, 0.9], ACCURACY).alias("_q"))
    return q.select("format", "n", *[F.col("_q")[i].cast("long").alias(c) for i, c in enumerate(["p10", "p50", "p90"])])


def approx_score_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile cumulative score after each over, per format."""
    worm = inn.running_by_over(inn.over_totals(common.balls(spark, tables_dir)))
    j = worm.join(_formats(spark, tables_dir), "match_id")
    q = j.groupBy("format", "over_no").agg(
        F.count(F.lit(1)).alias("innings"),
        F.percentile_approx("cum_runs", [0.5, 0.9], ACCURACY).alias("_q"))
    return q.select("format", "over_no", "innings", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"))


def approx_hot_keys(spark: SparkSession, tables_dir: str, report_share: float = 0.0075) -> DataFrame:
    """Heaviest keys of the ball topic and their share of all records.

    One aggregation pass: per-key counts are combined map-side, so each task
    ships at most one row per key it saw; keys at or above ``report_share``
    (between the 0.5% floor and the 1% guarantee) are reported.
    """
    counts = common.messages(spark, tables_dir).groupBy(value_text("key").alias("key_text")).agg(
        F.count(F.lit(1)).alias("est_records"))
    total = counts.select(F.sum("est_records")).scalar()
    return counts.select("key_text", "est_records", (F.col("est_records") / total).alias("share")).filter(
        F.col("share") >= F.lit(report_share))
