"""The course of play: turning points of momentum, and sequences of balls given as patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.operators.innings import with_positions
from creaseline.operators.machines import PIECE, finds
from creaseline.operators.momentum import TurningPoints
from creaseline.operators.patterns import PatternSearch
from creaseline.plans import common

#: A wicket, two dots and a boundary; three wickets or three boundaries in quick succession.
PATTERNS = {"breakthrough": "WDDB", "collapse": "W[BDR]{0,5}W[BDR]{0,5}W", "onslaught": "B[DR]?B[DR]?B"}


def momentum_turning_points(spark: SparkSession, tables_dir: str, piece: int = PIECE) -> DataFrame:
    """The balls at which momentum turned, and since when it had been building."""
    balls = common.balls(spark, tables_dir).select("event_id", "match_id", "innings", "over", "ball", "is_boundary", "is_wicket")
    found = finds(with_positions(balls).drop("over", "ball"), TurningPoints(), "event_id string, position long, direction string, since_position long", piece)
    return found.select("event_id", "match_id", "innings", "position", "direction", "since_position")


def ball_pattern_search(spark: SparkSession, tables_dir: str, patterns: dict[str, str] | None = None, piece: int = PIECE) -> DataFrame:
    """Where sequences of play end, each with its shortest occurrence.

    ``patterns`` are regular expressions over the letters W (wicket), B (boundary), D (dot ball) and R (other runs).
    """
    balls = common.balls(spark, tables_dir).select("event_id", "match_id", "innings", "over", "ball", "runs", "is_boundary", "is_wicket", "is_dot")
    found = finds(with_positions(balls, sums=["runs"]).drop("over", "ball"), PatternSearch(patterns or PATTERNS),
                  "pattern string, first_event_id string, last_event_id string, balls long, runs long", piece)
    return found.select("pattern", "match_id", "innings", "first_event_id", "last_event_id", "balls", "runs")
