"""The match analytics document: totals per match and the live formulas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.metrics import DEFAULT_OVERS, DEFAULT_TARGET, with_analytics


def ball_totals(balls: DataFrame, keys: list[str]) -> DataFrame:
    """Runs, balls, wickets, dots and boundaries per key group; every row is
    one ball and the flags are taken as given (null counts as false)."""
    return balls.groupBy(*keys).agg(
        F.sum("runs").cast("long").alias("runs"),
        F.count(F.lit(1)).alias("balls"),
        F.count_if(F.col("is_wicket")).alias("wickets"),
        F.count_if(F.col("is_dot")).alias("dots"),
        F.count_if(F.col("is_boundary")).alias("boundaries"),
    )


def analytics_documents(balls: DataFrame, as_of: Column, keys: list[str] | None = None,
                        target=DEFAULT_TARGET, overs=DEFAULT_OVERS,
                        nested: bool = True) -> DataFrame:
    """One analytics document per key group (default: per match).

    With ``nested`` the win probability is a struct<home, away> as stored;
    otherwise it is flattened into win_probability_home / _away.
    """
    keys = keys or ["match_id"]
    docs = with_analytics(ball_totals(balls, keys), target=target, overs=overs)
    prob = ([F.struct(F.col("win_probability_home").alias("home"),
                      F.col("win_probability_away").alias("away")).alias("win_probability")]
            if nested else ["win_probability_home", "win_probability_away"])
    return docs.select(
        *keys, "pressure_index", *prob, "current_run_rate", "required_run_rate",
        "momentum_state", "projected_score", "commentary",
        as_of.cast("timestamp").alias("last_updated"),
    )
