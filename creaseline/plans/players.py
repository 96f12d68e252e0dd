"""Player jobs: canonical names, career records, head-to-heads, series
leaders and a per-match impact score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creaseline.functions.names import PLACEHOLDER_NAMES, player_key
from creaseline.operators import innings as inn
from creaseline.operators.opponents import opponent_adjusted_ratings
from creaseline.plans import common
from creaseline.plans.matches import current_matches
from creaseline.session import saved_step


def name_table(rows: DataFrame, balls: Column | None = None) -> DataFrame:
    """One row per exact spelling seen as batter or bowler: uses, key and display name.

    A row stands for one ball, or for as many as ``balls`` says. Keys are computed once per distinct spelling after a
    partial-aggregated count, so the Python key function never sees ball rows.
    """
    both = rows.select(F.explode(F.array("batsman", "bowler")).alias("spelling"), (F.lit(1) if balls is None else balls).alias("n")).filter(
        F.col("spelling").isNotNull())
    uses = both.groupBy("spelling").agg(F.sum("n").cast("long").alias("uses"))
    keyed = uses.withColumn("name_key", player_key(F.col("spelling"))).filter(F.col("name_key") != F.lit(""))
    display = keyed.groupBy("name_key").agg(
        F.min_by("spelling", F.struct((-F.col("uses")).alias("u"), F.col("spelling").alias("s"))).alias("display_name"))
    return keyed.join(display, "name_key").select("spelling", "name_key", "display_name", "uses")


def player_name_canonicalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of a player name mapped to its key and display name."""
    return name_table(common.balls(spark, tables_dir))


def keyed_balls(balls: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Balls with batter_key / bowler_key (and display names) attached."""
    names = names if names is not None else name_table(balls)
    n = names.select("spelling", "name_key", "display_name")
    bat = n.select(F.col("spelling").alias("batsman"), F.col("name_key").alias("batter_key"),
                   F.col("display_name").alias("batter_display"))
    bowl = n.select(F.col("spelling").alias("bowler"), F.col("name_key").alias("bowler_key"),
                    F.col("display_name").alias("bowler_display"))
    return balls.join(bat, "batsman", "left").join(bowl, "bowler", "left")


def innings_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of each batter and bowler, as spelled, in each innings.

    Player jobs start from these saved totals: the topic is parsed once, and names are joined to totals, not to balls.
    """
    balls = common.balls(spark, tables_dir)
    return saved_step(balls.groupBy("match_id", "innings", "batsman", "bowler").agg(
        F.count(F.lit(1)).alias("balls"), F.sum("runs").cast("long").alias("runs"), F.count_if(F.col("runs") == 4).alias("fours"),
        F.count_if(F.col("runs") == 6).alias("sixes"), F.count_if(F.col("is_wicket")).alias("wickets"), F.count_if(F.col("is_dot")).alias("dots")), "innings-pairs")


def _player_innings(spark: SparkSession, tables_dir: str, name: str, fallback_match: str) -> DataFrame:
    """Totals of each player in each innings, as 'batsman' or 'bowler', without placeholder names and the fallback match."""
    pairs = innings_pairs(spark, tables_dir)
    names = name_table(pairs, F.col("balls")).select(F.col("spelling").alias(name), "name_key", "display_name")
    real = pairs.filter((F.col("match_id") != F.lit(fallback_match)) & ~F.col(name).isin(*PLACEHOLDER_NAMES))
    sums = [F.sum(c).cast("long").alias(c) for c in ("balls", "runs", "fours", "sixes", "wickets", "dots")]
    return (real.groupBy("match_id", "innings", name).agg(*sums).join(names, name)
            .groupBy("name_key", "display_name", "match_id", "innings").agg(*sums))


def batter_career_stats(spark: SparkSession, tables_dir: str,
                        fallback_match: str = common.FALLBACK_MATCH) -> DataFrame:
    """Career batting record per player key across all matches."""
    per_innings = _player_innings(spark, tables_dir, "batsman", fallback_match)
    c = per_innings.groupBy("name_key", "display_name").agg(
        F.count(F.lit(1)).alias("innings"), F.sum("runs").cast("long").alias("runs"),
        F.sum("balls").cast("long").alias("balls"), F.sum("fours").cast("long").alias("fours"),
        F.sum("sixes").cast("long").alias("sixes"), F.sum("wickets").cast("long").alias("dismissals"),
        F.max("runs").alias("highest"))
    return c.select("*", F.when(F.col("dismissals") > 0, F.col("runs") / F.col("dismissals")).alias("average"),
                    inn.strike_rate().alias("strike_rate"))


def bowler_career_stats(spark: SparkSession, tables_dir: str,
                        fallback_match: str = common.FALLBACK_MATCH) -> DataFrame:
    """Career bowling record per player key: best figures, economy and average."""
    per_innings = _player_innings(spark, tables_dir, "bowler", fallback_match)
    c = per_innings.groupBy("name_key", "display_name").agg(
        F.sum("balls").cast("long").alias("balls"), F.sum("runs").cast("long").alias("runs_conceded"),
        F.sum("wickets").cast("long").alias("wickets"), F.sum("dots").cast("long").alias("dots"),
        F.min(F.struct((-F.col("wickets")).alias("nw"), F.col("runs").alias("r"))).alias("_best"))
    return c.select("name_key", "display_name", "balls", "runs_conceded", "wickets", "dots",
                    (-F.col("_best.nw")).cast("long").alias("best_wickets"),
                    F.col("_best.r").cast("long").alias("best_runs"),
                    inn.economy().alias("economy"),
                    F.when(F.col("wickets") > 0, F.col("runs_conceded") / F.col("wickets")).alias("average"))


def pair_totals(balls: DataFrame, fallback_match: str = common.FALLBACK_MATCH) -> DataFrame:
    """Totals of every batter and bowler pair, without placeholder names and the fallback match.

    Balls are totalled by exact spelling first, so that only the totals are given name keys and move again.
    """
    counted = {"balls": F.count(F.lit(1)), "runs": F.sum("runs"), "dots": F.count_if("is_dot"),
               "boundaries": F.count_if("is_boundary"), "dismissals": F.count_if("is_wicket")}
    spelled = common.real_balls(balls, fallback_match).groupBy("batsman", "bowler").agg(*[total.alias(name) for name, total in counted.items()])
    keyed = spelled.withColumn("batter_key", player_key("batsman")).withColumn("bowler_key", player_key("bowler"))
    return (keyed.filter((F.col("batter_key") != F.lit("")) & (F.col("bowler_key") != F.lit("")))
            .groupBy("batter_key", "bowler_key").agg(*[F.sum(name).cast("long").alias(name) for name in counted]))


def batter_vs_bowler(spark: SparkSession, tables_dir: str,
                     fallback_match: str = common.FALLBACK_MATCH) -> DataFrame:
    """Head-to-head record for every batter and bowler key pair."""
    return pair_totals(common.balls(spark, tables_dir), fallback_match)


def opponent_adjusted_player_ratings(spark: SparkSession, tables_dir: str, fallback_match: str = common.FALLBACK_MATCH) -> DataFrame:
    """Ratings of all batters and bowlers, in runs per 100 balls against average opponents."""
    return opponent_adjusted_ratings(pair_totals(common.balls(spark, tables_dir), fallback_match))


def series_of_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series of each listed match (latest snapshot, trimmed, blank left out)."""
    cur = current_matches(common.match_info(spark, tables_dir))
    return cur.select("match_id", "series").filter(F.col("series").isNotNull() & (F.col("series") != F.lit("")))


def top_run_scorers_by_series(spark: SparkSession, tables_dir: str, k: int = 5,
                              fallback_match: str = common.FALLBACK_MATCH) -> DataFrame:
    """The k leading run scorers of each series.

    ``row_number() <= k`` per series plans as a window group limit, so each
    map task keeps at most k rows per series before the shuffle.
    """
    per = (_player_innings(spark, tables_dir, "batsman", fallback_match).join(series_of_matches(spark, tables_dir), "match_id")
           .groupBy("series", "name_key").agg(F.sum("runs").cast("long").alias("runs"), F.sum("balls").cast("long").alias("balls")))
    w = Window.partitionBy("series").orderBy(F.col("runs").desc(), F.col("name_key").asc())
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("series", "rank", "name_key", "runs", "balls"))


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def player_impact(spark: SparkSession, tables_dir: str,
                  fallback_match: str = common.FALLBACK_MATCH) -> DataFrame:
    """A per-player, per-match impact score.

    batting = runs + fours + 2 * sixes, plus (runs - balls * match run rate / 6):
    the runs scored above what the match's average rate would give for the
    balls faced. bowling = 25 * wickets + dots, plus (balls * match rate / 6 -
    runs conceded). impact = batting + bowling. Placeholder names and the
    fallback match are left out.
    """
    pairs = innings_pairs(spark, tables_dir).filter(F.col("match_id") != F.lit(fallback_match))
    rate = pairs.groupBy("match_id").agg((F.sum("runs") / F.sum("balls")).alias("rpb"))

    def role(name: str, **totals: str) -> DataFrame:
        """Totals per match and player key; few rows are left by then, so the key is made on the spot."""
        sums = [F.sum(c).cast("long").alias(alias) for alias, c in totals.items()]
        spelled = pairs.filter(~F.col(name).isin(*PLACEHOLDER_NAMES)).groupBy("match_id", name).agg(*sums)
        return (spelled.select("match_id", player_key(name).alias("name_key"), *totals).filter(F.col("name_key") != F.lit(""))
                .groupBy("match_id", "name_key").agg(*[F.sum(c).alias(c) for c in totals]))

    bat = role("batsman", runs="runs", balls_faced="balls", fours="fours", sixes="sixes")
    bowl = role("bowler", balls_bowled="balls", runs_conceded="runs", wickets="wickets", dots_bowled="dots")
    z = _zero
    j = bat.join(bowl, ["match_id", "name_key"], "full_outer").join(rate, "match_id")
    batting = z("runs") + z("fours") + F.lit(2) * z("sixes") + (z("runs") - z("balls_faced") * F.col("rpb"))
    bowling = F.lit(25) * z("wickets") + z("dots_bowled") + (z("balls_bowled") * F.col("rpb") - z("runs_conceded"))
    return j.select("match_id", "name_key",
                    z("runs").cast("long").alias("runs"), z("balls_faced").cast("long").alias("balls_faced"),
                    z("wickets").cast("long").alias("wickets"), z("dots_bowled").cast("long").alias("dots_bowled"),
                    z("runs_conceded").cast("long").alias("runs_conceded"),
                    F.round(batting, 2).alias("batting_impact"), F.round(bowling, 2).alias("bowling_impact"),
                    F.round(batting + bowling, 2).alias("impact"))
