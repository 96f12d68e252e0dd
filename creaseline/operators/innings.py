"""Per-innings views over ball rows: totals, overs, phases, partnerships,
streaks and gaps. Ordered views use the skew-safe ordered scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.functions.numeric import overs_notation, round_exact
from creaseline.operators.scan import ordered_scan

INNINGS = ["match_id", "innings"]
BALL_ORDER = ["over", "ball", "event_id"]


def over_number(over="over"):
    return F.floor(F.col(over)).cast("int")


def totals(balls: DataFrame, keys: list[str]) -> DataFrame:
    """Runs, wickets, dots, boundaries and balls per key group."""
    return balls.groupBy(*keys).agg(
        F.sum("runs").cast("long").alias("runs"),
        F.count_if(F.col("is_wicket")).alias("wickets"),
        F.count_if(F.col("is_dot")).alias("dots"),
        F.count_if(F.col("is_boundary")).alias("boundaries"),
        F.count(F.lit(1)).alias("balls"),
    )


def over_totals(balls: DataFrame) -> DataFrame:
    return totals(balls.withColumn("over_no", over_number()), INNINGS + ["over_no"])


def with_positions(balls: DataFrame, sums: list[str] | None = None) -> DataFrame:
    """Balls numbered 1..n within their innings in playing order, with
    running totals of ``sums`` (0/1 flags or runs)."""
    return ordered_scan(balls, INNINGS, BALL_ORDER, sums=sums)


def flag_runs(balls: DataFrame, flag: str, extra_sums: dict | None = None) -> DataFrame:
    """Maximal runs of consecutive balls with ``flag`` true within an innings.

    Consecutive flagged balls share the running count of unflagged balls,
    so each run is a plain group-by on that count.
    """
    marked = balls.withColumn("_off", F.when(F.coalesce(F.col(flag), F.lit(False)), 0).otherwise(1))
    scanned = ordered_scan(marked, INNINGS, BALL_ORDER, sums=["_off"])
    on = scanned.filter(F.col("_off") == 0)
    extra_sums = extra_sums or {}
    return on.groupBy(*INNINGS, "cum__off").agg(
        F.min_by("event_id", "position").alias("first_event_id"),
        F.max_by("event_id", "position").alias("last_event_id"),
        F.count(F.lit(1)).alias("length"),
        *[agg.alias(name) for name, agg in extra_sums.items()],
    ).drop("cum__off")


def partnerships(balls: DataFrame) -> DataFrame:
    """Partnerships between wickets: partnership k holds the balls after the
    (k-1)th wicket up to and including the kth."""
    marked = balls.withColumn("_w", F.coalesce(F.col("is_wicket"), F.lit(False)).cast("int"))
    scanned = ordered_scan(marked, INNINGS, BALL_ORDER, sums=["_w"])
    numbered = scanned.withColumn("partnership_no", (F.col("cum__w") - F.col("_w") + 1).cast("int"))
    return numbered.groupBy(*INNINGS, "partnership_no").agg(
        F.sum("runs").cast("long").alias("runs"),
        F.count(F.lit(1)).alias("balls"),
        F.max_by(F.col("_w") == 1, "position").alias("ended_by_wicket"),
    )


def missing_ball_ranges(balls: DataFrame) -> DataFrame:
    """Ranges of ball numbers absent between 1 and the largest ball of each innings."""
    present = balls.filter(F.col("ball") > 0).select(*INNINGS, "ball").distinct()
    scanned = ordered_scan(present, INNINGS, ["ball"], previous=["ball"])
    gaps = scanned.select(*INNINGS, (F.coalesce(F.col("prev_ball"), F.lit(0)) + 1).alias("from_ball"),
                          (F.col("ball") - 1).alias("to_ball"))
    return gaps.filter(F.col("to_ball") >= F.col("from_ball")).select(
        *INNINGS, F.col("from_ball").cast("int"), F.col("to_ball").cast("int"),
        (F.col("to_ball") - F.col("from_ball") + 1).cast("int").alias("missing"))


def running_by_over(over_rows: DataFrame) -> DataFrame:
    """Cumulative runs, wickets and balls after each over of an innings.

    Runs on per-over totals, so a group holds at most one row per over
    number however many balls the innings has.
    """
    w = Window.partitionBy(*INNINGS).orderBy("over_no").rowsBetween(Window.unboundedPreceding, 0)
    return over_rows.select(
        *INNINGS, "over_no", F.col("runs").alias("over_runs"),
        F.sum("runs").over(w).cast("long").alias("cum_runs"),
        F.sum("wickets").over(w).cast("long").alias("cum_wickets"),
        F.sum("balls").over(w).cast("long").alias("cum_balls"),
    )


def strike_rate(runs="runs", balls="balls"):
    return round_exact(F.col(runs).cast("double") * F.lit(100.0) / F.col(balls).cast("double"), 2)


def economy(runs="runs_conceded", balls="balls"):
    return round_exact(F.col(runs).cast("double") / (F.col(balls).cast("double") / F.lit(6.0)), 2)


__all__ = ["totals", "over_totals", "with_positions", "flag_runs", "partnerships", "missing_ball_ranges",
           "running_by_over", "strike_rate", "economy", "overs_notation", "over_number"]
