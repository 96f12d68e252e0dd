"""The live analytics formulas: run rates, pressure, win probability,
projected score, momentum and commentary.

Each formula keeps the operation order of the live job, because rounded
rates feed later formulas and a rearranged expression rounds differently
(``runs * 6 / balls`` is not ``runs / (balls / 6.0)`` in doubles).
``with_analytics`` evaluates them in staged projections so that every
rounding reads a plain column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.numeric import round_exact

DEFAULT_TARGET = 180
DEFAULT_OVERS = 20

MOMENTUM_STATES = ("stable", "rising", "falling", "shift")


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def momentum_state(boundaries, wickets) -> Column:
    """'shift' with 3+ boundaries and 2+ wickets, else 'falling' with 2+
    wickets, else 'rising' with 3+ boundaries, else 'stable'."""
    b, w = _c(boundaries), _c(wickets)
    return (F.when((b >= 3) & (w >= 2), F.lit("shift"))
            .when(w >= 2, F.lit("falling"))
            .when(b >= 3, F.lit("rising"))
            .otherwise(F.lit("stable")))


def momentum_commentary(state, runs, wickets) -> Column:
    """The one-line commentary stored with each document."""
    return F.format_string("Over momentum: %s. Runs: %d/%d.", _c(state),
                           _c(runs).cast("long"), _c(wickets).cast("long"))


def current_run_rate(runs, balls) -> Column:
    """Runs per over, unrounded: runs / (balls / 6.0)."""
    return _c(runs).cast("double") / (_c(balls).cast("double") / F.lit(6.0))


def required_run_rate(runs, balls, target=DEFAULT_TARGET, overs=DEFAULT_OVERS) -> Column:
    """Runs per over still needed, unrounded: (max(trunc(target) - runs, 0) * 6) /
    max(trunc(overs * 6) - balls, 1)."""
    need = F.greatest(F.floor(_c(target).cast("double")).cast("long") - _c(runs).cast("long"), F.lit(0).cast("long"))
    left = F.greatest(F.floor(_c(overs).cast("double") * F.lit(6.0)).cast("long") - _c(balls).cast("long"),
                      F.lit(1).cast("long"))
    return (need * F.lit(6)).cast("double") / left.cast("double")


def dot_ball_percentage(dots, balls) -> Column:
    """Share of dot balls in percent, unrounded."""
    return (_c(dots).cast("double") / _c(balls).cast("double")) * F.lit(100.0)


def pressure_index(required_rate, current_rate, dot_pct, wickets) -> Column:
    """Weighted pressure, clamped to 0..100 (unrounded): 40% rate ratio, 30% dot
    share, 30% wickets. A non-positive current rate counts as 0.1."""
    crr = _c(current_rate)
    safe = F.when(crr > 0, crr).otherwise(F.lit(0.1))
    raw = ((_c(required_rate) / safe) * F.lit(0.4)
           + (_c(dot_pct) / F.lit(100.0)) * F.lit(0.3)
           + (_c(wickets).cast("double") / F.lit(10.0)) * F.lit(0.3)) * F.lit(100.0)
    return F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw))


def win_probability_home(pressure) -> Column:
    """Win probability of the batting side, unrounded: 1 - pressure / 100 clamped to 0..1."""
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(1.0) - _c(pressure) / F.lit(100.0)))


def projected_score(current_rate, overs=DEFAULT_OVERS) -> Column:
    """Current rate times the scheduled overs, unrounded."""
    return _c(current_rate) * _c(overs).cast("double")


def with_analytics(df: DataFrame, runs="runs", balls="balls", wickets="wickets",
                   dots="dots", boundaries="boundaries",
                   target=DEFAULT_TARGET, overs=DEFAULT_OVERS) -> DataFrame:
    """Add the analytics columns to a frame of totals.

    Adds current_run_rate, required_run_rate, pressure_index,
    win_probability_home, win_probability_away, projected_score,
    momentum_state and commentary. ``target`` and ``overs`` may be numbers
    or columns. Totals are read, never changed.
    """
    keep = df.columns
    r, n, w, d, b = _c(runs), _c(balls), _c(wickets), _c(dots), _c(boundaries)
    # Each rounding reads a column of an earlier projection, never a nested formula.
    stage = df.select(*keep, current_run_rate(r, n).alias("_crr_raw"),
                      required_run_rate(r, n, target, overs).alias("_rrr_raw"),
                      dot_ball_percentage(d, n).alias("_dot_pct"), _c(overs).cast("double").alias("_overs"))
    stage = stage.select(*keep, "_dot_pct", "_overs", "_rrr_raw",
                         round_exact("_crr_raw", 2).alias("current_run_rate"))
    stage = stage.select(*keep, "_dot_pct", "_overs", "current_run_rate",
                         round_exact("_rrr_raw", 2).alias("required_run_rate"))
    stage = stage.select(*keep, "_overs", "current_run_rate", "required_run_rate",
                         pressure_index("required_run_rate", "current_run_rate", "_dot_pct", w).alias("_pressure_raw"),
                         projected_score("current_run_rate", "_overs").alias("_proj_raw"))
    stage = stage.select(*keep, "current_run_rate", "required_run_rate",
                         round_exact("_pressure_raw", 2).alias("pressure_index"),
                         round_exact("_proj_raw", 1).alias("projected_score"))
    stage = stage.select(*keep, "current_run_rate", "required_run_rate", "pressure_index", "projected_score",
                         win_probability_home("pressure_index").alias("_home_raw"))
    stage = stage.select(*keep, "current_run_rate", "required_run_rate", "pressure_index", "projected_score",
                         round_exact("_home_raw", 4).alias("win_probability_home"))
    stage = stage.select(*keep, "current_run_rate", "required_run_rate", "pressure_index", "projected_score",
                         "win_probability_home", (F.lit(1.0) - F.col("win_probability_home")).alias("_away_raw"))
    return stage.select(
        *keep, "current_run_rate", "required_run_rate", "pressure_index",
        "win_probability_home",
        round_exact("_away_raw", 4).alias("win_probability_away"),
        "projected_score",
        momentum_state(b, w).alias("momentum_state"),
        momentum_commentary(momentum_state(b, w), r, w).alias("commentary"),
    )
