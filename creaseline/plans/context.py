"""Balls in the light of their match: what was known of it at the time, and what an innings is worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.operators.innings import INNINGS, with_positions
from creaseline.operators.resources import WICKETS, resource_table
from creaseline.operators.scan import ordered_scan
from creaseline.plans import common
from creaseline.plans.matches import latest_snapshot
from creaseline.session import saved_step

DETAILS = ["status", "winner", "batting_first", "home_team", "away_team", "series", "venue"]


def details_as_of(balls: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each ball with the latest snapshot of its match that isn't later than the ball.

    Balls and snapshots are put in one order by match and time, and each ball takes the greatest
    snapshot before it, so a match may have any number of either.
    """
    snapshot = F.struct(F.col("updated_at").alias("snapshot_at"), *DETAILS)
    known = snapshots.select("match_id", F.col("updated_at").alias("at"), F.lit(0).alias("kind"), F.lit("").alias("event_id"), snapshot.alias("snapshot"))
    thrown = balls.select("match_id", F.col("timestamp").alias("at"), F.lit(1).alias("kind"), "event_id", F.lit(None).cast(known.schema["snapshot"].dataType).alias("snapshot"))
    in_time = ordered_scan(known.unionByName(thrown), ["match_id"], ["at", "kind", "event_id"], maxes=["snapshot"], materialize=True)
    return in_time.filter(F.col("kind") == 1).select("event_id", "match_id", F.col("at").alias("ball_at"), "prev_max_snapshot.*")


def match_details_as_of_ball(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ball with the match details known when it was taken in."""
    return details_as_of(common.balls(spark, tables_dir), common.match_info(spark, tables_dir))


def ball_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balls of first and second innings of listed matches, with the balls left and wickets lost before and after each."""
    matches = latest_snapshot(common.match_info(spark, tables_dir)).filter(F.col("overs_per_side") > 0).select("match_id", "overs_per_side", "status")
    balls = common.balls(spark, tables_dir).filter(F.col("innings").isin(1, 2)).select("event_id", *INNINGS, "over", "ball", "runs", "is_wicket")
    placed = with_positions(balls.join(matches, "match_id").withColumn("out", F.col("is_wicket").cast("int")), sums=["runs", "out"])
    left = lambda bowled: F.greatest(6 * F.col("overs_per_side") - bowled, F.lit(0)).cast("int")
    lost = lambda wickets: F.least(wickets, F.lit(WICKETS)).cast("int")
    return placed.select("event_id", *INNINGS, "overs_per_side", "status", "runs", "is_wicket", "cum_runs",
                         left(F.col("position") - 1).alias("balls_left"), lost(F.col("cum_out") - F.col("out")).alias("wickets_lost"),
                         left(F.col("position")).alias("left_after"), lost(F.col("cum_out")).alias("lost_after"))


def projected(balls: DataFrame, resources: DataFrame) -> DataFrame:
    """Expected runs, projected total and, in a chase, the par score after each ball."""
    after = resources.select("overs_per_side", F.col("balls_left").alias("left_after"), F.col("wickets_lost").alias("lost_after"), "expected_runs")
    whole = resources.filter((F.col("wickets_lost") == 0) & (F.col("balls_left") == 6 * F.col("overs_per_side"))).select(
        "overs_per_side", F.col("expected_runs").alias("whole"))
    first = balls.filter(F.col("innings") == 1).groupBy("match_id").agg(F.sum("runs").alias("target"))
    par = F.when(F.col("innings") == 2, F.col("target") * (1 - F.try_divide("expected_runs", "whole")))
    return (balls.join(after, ["overs_per_side", "left_after", "lost_after"], "left").join(whole, "overs_per_side", "left").join(first, "match_id", "left")
            .select("event_id", *INNINGS, "expected_runs", (F.col("cum_runs") + F.col("expected_runs")).alias("projected_total"), par.alias("par_score")))


def completed_resources(balls: DataFrame) -> DataFrame:
    """Expected runs by overs per side, balls left and wickets lost, from first innings of completed matches."""
    return resource_table(balls.filter((F.col("innings") == 1) & (F.col("status") == "complete")))


def resource_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every innings projected from what balls left and wickets in hand have been worth in completed matches."""
    balls = saved_step(ball_states(spark, tables_dir), "ball-states")
    return projected(balls, saved_step(completed_resources(balls), "resources"))


def write_resources(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Store the table of expected runs, for displays that project innings themselves."""
    completed_resources(ball_states(spark, tables_dir)).write.parquet(path)
