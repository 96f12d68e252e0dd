"""Elo team ratings: an ordered fold over matches with a small carried state.

Ratings are a strict recurrence in time order: each match updates both
teams from their ratings before it. The matches are range-partitioned by
(start time, match id) into time slices; the slices are folded in order,
one small Spark job per slice, carrying only the ratings table (one number
per team) from slice to slice. No task holds more than its slice and the
number of sequential steps is the number of slices, not of matches.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.session import work_root

# Ship this module's code with its tasks, so Python workers can run the slice fold
# without the package installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INITIAL_RATING = 1500.0
K_FACTOR = 20.0


def _fold(ratings: dict, counts: dict, k: float, initial: float):
    def run(rows):
        r, c = dict(ratings), dict(counts)
        for row in rows:
            a, b = r.get(row.home, initial), r.get(row.away, initial)
            expected_home = 1.0 / (1.0 + 10.0 ** ((b - a) / 400.0))
            delta = k * (row.home_won - expected_home)
            r[row.home], r[row.away] = a + delta, b - delta
            c[row.home] = c.get(row.home, 0) + 1
            c[row.away] = c.get(row.away, 0) + 1
        changed = {t for t in c if c[t] != counts.get(t, 0)}
        yield {t: (r[t], c[t]) for t in changed}
    return run


def _season_ratings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold matches that arrive whole seasons at a time, in order; only one season's ratings are held."""
    season, ratings, counts = None, {}, {}

    def finished() -> pd.DataFrame:
        return pd.DataFrame({"season": season, "team_key": list(ratings), "rating": list(ratings.values()),
                             "matches": [counts[t] for t in ratings]})

    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.season != season:
                if ratings:
                    yield finished()
                season, ratings, counts = row.season, {}, {}
            home, away = ratings.get(row.home, INITIAL_RATING), ratings.get(row.away, INITIAL_RATING)
            gain = K_FACTOR * (row.home_won - 1.0 / (1.0 + 10.0 ** ((away - home) / 400.0)))
            ratings[row.home], ratings[row.away] = home + gain, away - gain
            for team in (row.home, row.away):
                counts[team] = counts.get(team, 0) + 1
    if ratings:
        yield finished()


def utc_year(time: str) -> Column:
    """Year on the UTC calendar, whatever the session's time zone."""
    return F.year(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")))


def season_elo_ratings(results: DataFrame) -> DataFrame:
    """Rating and matches per team and season (UTC year of start_at), every season from the start.

    Seasons are folded side by side. A match of a team against itself is left out.
    """
    seasons = (results.filter(F.col("home") != F.col("away"))
               .select(utc_year("start_at").alias("season"), "start_at", "match_id", "home", "away", "home_won")
               .repartition("season").sortWithinPartitions("season", "start_at", "match_id")
               .select("season", "home", "away", "home_won"))
    return seasons.mapInPandas(_season_ratings, "season int, team_key string, rating double, matches bigint")


def elo_ratings(spark: SparkSession, results: DataFrame, slices: int | None = None,
                k: float = K_FACTOR, initial: float = INITIAL_RATING) -> DataFrame:
    """Final rating and matches processed per team.

    ``results`` has start_at, match_id, home, away (team keys) and home_won
    (1.0 or 0.0). Slices are checkpointed first so every slice job reads the
    same, already sorted rows.
    """
    work_root(spark)
    ordered = (results.select("start_at", "match_id", "home", "away", F.col("home_won").cast("double"))
               .repartitionByRange(*([slices] if slices else []), "start_at", "match_id")
               .sortWithinPartitions("start_at", "match_id")
               .checkpoint(eager=True))
    rdd = ordered.rdd
    ratings: dict = {}
    counts: dict = {}
    for part in range(rdd.getNumPartitions()):
        for update in spark.sparkContext.runJob(rdd, _fold(ratings, counts, k, initial), [part]):
            for team, (rating, n) in update.items():
                ratings[team], counts[team] = rating, n
    rows = [(t, float(ratings[t]), int(counts[t])) for t in sorted(ratings)]
    return spark.createDataFrame(rows, "team_key string, rating double, matches bigint")
