"""Match-list jobs: the current match list, team tables, venues, result
checks, summaries and team ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creaseline.functions.names import PLACEHOLDER_NAMES, normalize_format, player_key, strip_spaces, team_key
from creaseline.operators import innings as inn
from creaseline.operators.ratings import elo_ratings, season_elo_ratings, utc_year
from creaseline.plans import common
from creaseline.plans.common import real_balls
from creaseline.session import saved_step

MATCH_INFO_COLUMNS = ["match_id", "series", "match_format", "overs_per_side", "home_team", "away_team",
                      "batting_first", "venue", "start_at", "status", "winner", "updated_at"]


def latest_snapshot(match_info: DataFrame) -> DataFrame:
    """One row per match: the snapshot with the latest updated_at.

    ``row_number() = 1`` lets Spark cut each match to one row per map task
    before the shuffle (window group limit).
    """
    w = Window.partitionBy("match_id").orderBy(F.col("updated_at").desc())
    return match_info.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_matches(match_info: DataFrame) -> DataFrame:
    """Latest snapshots with format and names cleaned."""
    latest = latest_snapshot(match_info)
    return latest.select(
        "match_id", strip_spaces("series").alias("series"), normalize_format("match_format").alias("match_format"),
        "overs_per_side", strip_spaces("home_team").alias("home_team"), strip_spaces("away_team").alias("away_team"),
        "batting_first", strip_spaces("venue").alias("venue"), "start_at", "status", "winner", "updated_at")


def match_info_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current match list, one cleaned row per match."""
    return current_matches(common.match_info(spark, tables_dir))


def _team_keys(names: DataFrame) -> DataFrame:
    """Key and display name per trimmed team spelling (computed on distinct spellings)."""
    spellings = names.groupBy("team").agg(F.count(F.lit(1)).alias("uses"))
    keyed = spellings.withColumn("team_key", team_key(F.col("team")))
    display = keyed.groupBy("team_key").agg(
        F.min_by("team", F.struct((-F.col("uses")).alias("u"), F.col("team").alias("t"))).alias("display_name"))
    return keyed.join(display, "team_key").select("team", "team_key", "display_name")


def team_sides(current: DataFrame) -> DataFrame:
    """Each match twice, once per side, with that side's trimmed team name."""
    return current.select("match_id", "status", "winner", "batting_first",
                          F.explode(F.array(
                              F.struct(F.lit("home").alias("side"), F.col("home_team").alias("team")),
                              F.struct(F.lit("away").alias("side"), F.col("away_team").alias("team")))).alias("s")
                          ).select("match_id", "status", "winner", "batting_first", "s.side", "s.team")


def team_results_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches, wins, losses, abandoned and in-progress matches per team."""
    sides = team_sides(current_matches(common.match_info(spark, tables_dir)))
    keys = _team_keys(sides)
    j = sides.join(keys, "team")
    return j.groupBy("team_key").agg(
        F.first("display_name").alias("display_name"),
        F.count_if(F.col("status") == "complete").alias("played"),
        F.count_if(F.col("winner") == F.col("side")).alias("won"),
        F.count_if(F.col("winner").isin("home", "away") & (F.col("winner") != F.col("side"))).alias("lost"),
        F.count_if(F.col("status") == "abandoned").alias("abandoned"),
        F.count_if(F.col("status") == "in_progress").alias("in_progress"),
    )


def decided_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed matches with a recorded winner, with both sides' team keys."""
    cur = current_matches(common.match_info(spark, tables_dir)).filter(
        (F.col("status") == "complete") & F.col("winner").isin("home", "away"))
    keys = _team_keys(team_sides(cur)).select("team", "team_key")
    home = keys.select(F.col("team").alias("home_team"), F.col("team_key").alias("home"))
    away = keys.select(F.col("team").alias("away_team"), F.col("team_key").alias("away"))
    return cur.join(home, "home_team").join(away, "away_team").select(
        "start_at", "match_id", "home", "away", (F.col("winner") == "home").cast("double").alias("home_won"))


def team_elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elo ratings per team, updated match by match in start time order (ties by match id)."""
    return elo_ratings(spark, decided_matches(spark, tables_dir))


def team_elo_ratings_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elo ratings per team that start afresh each season, so that seasons are rated in parallel."""
    return season_elo_ratings(decided_matches(spark, tables_dir))


def _points_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ended matches of a series with their season (UTC year) and both sides' team keys."""
    ended = current_matches(common.match_info(spark, tables_dir)).filter(
        F.col("status").isin("complete", "abandoned") & F.col("series").isNotNull() & (F.col("series") != F.lit("")))
    keys = _team_keys(team_sides(ended)).select("team", "team_key")
    home, away = (keys.select(F.col("team").alias(f"{side}_team"), F.col("team_key").alias(side)) for side in ("home", "away"))
    return (ended.join(home, "home_team").join(away, "away_team").filter(F.col("home") != F.col("away"))
            .select("match_id", "series", utc_year("start_at").alias("season"), "status", "winner", "batting_first", "overs_per_side", "home", "away"))


def series_points_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League table of every series and season: a win gives two points, a tie or no result one.

    Net run rate is runs per over scored minus conceded, over matches with balls in both innings. A side
    that is all out counts as having faced all its overs.
    """
    listed = _points_matches(spark, tables_dir)
    innings = (common.balls(spark, tables_dir).filter(F.col("innings").isin(1, 2)).groupBy("match_id").pivot("innings", [1, 2])
               .agg(F.sum("runs").alias("runs"), F.count(F.lit(1)).alias("balls"), F.count_if(F.col("is_wicket")).alias("wickets")))
    rated = (F.col("status") == "complete") & F.col("batting_first").isin("home", "away") & F.col("1_balls").isNotNull() & F.col("2_balls").isNotNull()

    def side(name: str, other: str) -> Column:
        first = F.col("batting_first") == F.lit(name)
        pick = lambda own, what: F.when(rated, F.when(first == F.lit(own), what(1)).otherwise(what(2)))
        balls = lambda i: F.when(F.col(f"{i}_wickets") >= 10, F.col("overs_per_side") * 6).otherwise(F.col(f"{i}_balls"))
        runs = lambda i: F.col(f"{i}_runs")
        return F.struct(F.col(name).alias("team_key"), (F.col("winner") == F.lit(name)).alias("won"), (F.col("winner") == F.lit(other)).alias("lost"),
                        pick(True, runs).alias("scored"), pick(True, balls).alias("faced"), pick(False, runs).alias("conceded"), pick(False, balls).alias("bowled"))

    sides = listed.join(innings, "match_id", "left").select("series", "season", "status", "winner", F.inline(F.array(side("home", "away"), side("away", "home"))))
    complete = F.col("status") == "complete"
    table = sides.groupBy("series", "season", "team_key").agg(
        F.count_if(complete & F.col("won")).alias("won"), F.count_if(complete & F.col("lost")).alias("lost"),
        F.count_if(complete & F.col("winner").isNull()).alias("tied"), F.count_if(~complete).alias("no_result"),
        *[F.sum(c).alias(c) for c in ("scored", "faced", "conceded", "bowled")])
    table = table.select("*", (2 * F.col("won") + F.col("tied") + F.col("no_result")).alias("points"),
                         (F.try_divide(6 * F.col("scored"), "faced") - F.try_divide(6 * F.col("conceded"), "bowled")).alias("net_run_rate"))
    standing = Window.partitionBy("series", "season").orderBy(F.desc("points"), F.desc_nulls_last("net_run_rate"), "team_key")
    return table.select("series", "season", F.row_number().over(standing).alias("position"), "team_key", "won", "lost", "tied", "no_result", "points", "net_run_rate")


def batting_side_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which side batted first in every match, worked out from the players where the match list doesn't say.

    Recorded matches tell for how many balls a player batted or bowled for each team. In other matches, each ball's
    batter and bowler vote for the side for which they did so more often.
    """
    current = current_matches(common.match_info(spark, tables_dir))
    keys = _team_keys(team_sides(current)).select("team", "team_key")
    home, away = (keys.select(F.col("team").alias(f"{side}_team"), F.col("team_key").alias(side)) for side in ("home", "away"))
    recorded = F.coalesce(F.col("batting_first").isin("home", "away"), F.lit(False))
    sides = saved_step(current.join(home, "home_team", "left").join(away, "away_team", "left")
                       .select("match_id", F.when(recorded, F.col("batting_first")).alias("batting_first"), "home", "away"), "match-sides")
    # Balls are totalled by exact spelling before names get their keys.
    played = real_balls(common.balls(spark, tables_dir)).filter(F.col("innings").isin(1, 2)).groupBy("match_id", "innings", "batsman", "bowler").agg(F.count("*").alias("n"))
    keyed = played.withColumn("batter", player_key("batsman")).withColumn("bowling", player_key("bowler")).filter("batter != '' and bowling != ''")
    # A batter's side bats first if this is the first innings, a bowler's if it is the second.
    roles = F.inline(F.array(F.struct(F.col("batter").alias("player"), (F.col("innings") == 1).alias("first")),
                             F.struct(F.col("bowling").alias("player"), (F.col("innings") == 2).alias("first"))))
    seen = saved_step(keyed.select("match_id", "n", roles).groupBy("match_id", "player", "first").agg(F.sum("n").alias("n")).join(sides, "match_id"), "player-balls")
    team = F.when(F.col("first") == (F.col("batting_first") == "home"), F.col("home")).otherwise(F.col("away"))
    loyal = saved_step(seen.filter("batting_first is not null").groupBy("player", team.alias("team")).agg(F.sum("n").alias("balls")), "player-teams")
    asked = seen.filter("batting_first is null")
    for side in ("home", "away"):
        asked = asked.join(loyal.select("player", F.col("team").alias(side), F.col("balls").alias(f"for_{side}")), ["player", side], "left")
    lead = F.signum(F.coalesce("for_home", F.lit(0)) - F.coalesce("for_away", F.lit(0)))
    votes = asked.groupBy("match_id").agg(F.sum(F.col("n") * lead * F.when(F.col("first"), 1).otherwise(-1)).alias("votes"))
    voted = F.when(F.col("votes") > 0, "home").when(F.col("votes") < 0, "away")
    source = F.when(F.col("batting_first").isNotNull(), "recorded").when(voted.isNotNull(), "players").otherwise("unknown")
    return sides.join(votes, "match_id", "left").select("match_id", F.coalesce("batting_first", voted).alias("batting_first"), source.alias("source"))


def innings_runs(balls: DataFrame) -> DataFrame:
    """Runs and wickets per match and innings."""
    return balls.groupBy(*inn.INNINGS).agg(F.sum("runs").cast("long").alias("runs"),
                                           F.count_if(F.col("is_wicket")).alias("wickets"))


def venue_scoring_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-innings scoring and chase wins per venue and format."""
    cur = current_matches(common.match_info(spark, tables_dir)).filter(F.col("venue").isNotNull())
    first = innings_runs(common.balls(spark, tables_dir)).filter(F.col("innings") == 1)
    j = cur.join(first, "match_id")
    chased = ((F.col("status") == "complete") & F.col("batting_first").isNotNull()
              & F.col("winner").isin("home", "away") & (F.col("winner") != F.col("batting_first")))
    return j.groupBy("venue", F.col("match_format").alias("format")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(F.col("runs").cast("double")).alias("avg_first_innings"),
        F.max("runs").alias("max_first_innings"),
        F.count_if(chased).alias("chases_won"),
    )


def result_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded winner against the winner implied by innings totals."""
    cur = current_matches(common.match_info(spark, tables_dir)).filter(
        (F.col("status") == "complete") & F.col("batting_first").isNotNull())
    runs = innings_runs(common.balls(spark, tables_dir))
    by_match = runs.groupBy("match_id").agg(
        F.sum(F.when(F.col("innings") == 1, F.col("runs"))).alias("r1"),
        F.sum(F.when(F.col("innings") == 2, F.col("runs"))).alias("r2"),
        F.count_if(F.col("innings") == 1).alias("_i1"), F.count_if(F.col("innings") == 2).alias("_i2"))
    j = cur.join(by_match.filter((F.col("_i1") > 0) & (F.col("_i2") > 0)), "match_id")
    chaser = F.when(F.col("batting_first") == "home", F.lit("away")).otherwise(F.lit("home"))
    derived = (F.when(F.col("r2") > F.col("r1"), chaser).when(F.col("r2") < F.col("r1"), F.col("batting_first"))
               .otherwise(F.lit("tie")))
    return j.select("match_id", F.col("r1").cast("long"), F.col("r2").cast("long"), "winner",
                    derived.alias("derived_winner")).withColumn(
        "agrees", F.coalesce(F.col("derived_winner") == F.col("winner"), F.lit(False)))


def team_innings_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest innings total and lowest all-out total per team."""
    cur = current_matches(common.match_info(spark, tables_dir)).filter(F.col("batting_first").isNotNull())
    runs = innings_runs(common.balls(spark, tables_dir)).filter(F.col("innings").isin(1, 2))
    j = cur.join(runs, "match_id")
    side = F.when(F.col("innings") == 1, F.col("batting_first")).otherwise(
        F.when(F.col("batting_first") == "home", F.lit("away")).otherwise(F.lit("home")))
    j = j.withColumn("team", F.when(side == "home", F.col("home_team")).otherwise(F.col("away_team")))
    keys = _team_keys(team_sides(cur))
    j = j.join(keys.select("team", "team_key"), "team")
    return j.groupBy("team_key").agg(
        F.count(F.lit(1)).alias("innings"),
        F.max("runs").alias("highest_total"),
        F.min(F.when(F.col("wickets") >= 10, F.col("runs"))).alias("lowest_all_out"),
    )


def match_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed match: teams, result, innings scores, top scorer and best bowler."""
    from creaseline.plans.players import keyed_balls

    cur = current_matches(common.match_info(spark, tables_dir))
    balls = common.balls_for_reuse(spark, tables_dir)
    runs = innings_runs(balls).groupBy("match_id").agg(
        F.sum(F.when(F.col("innings") == 1, F.col("runs"))).cast("long").alias("inn1_runs"),
        F.sum(F.when(F.col("innings") == 1, F.col("wickets"))).cast("long").alias("inn1_wickets"),
        F.sum(F.when(F.col("innings") == 2, F.col("runs"))).cast("long").alias("inn2_runs"),
        F.sum(F.when(F.col("innings") == 2, F.col("wickets"))).cast("long").alias("inn2_wickets"))
    keyed = keyed_balls(balls)
    bat = (keyed.filter(F.col("batter_key").isNotNull() & ~F.col("batsman").isin(*PLACEHOLDER_NAMES))
           .groupBy("match_id", "batter_key").agg(F.sum("runs").alias("r"))
           .groupBy("match_id").agg(F.min_by("batter_key", F.struct((-F.col("r")).alias("a"),
                                                                    F.col("batter_key").alias("b"))).alias("top_scorer")))
    bowl = (keyed.filter(F.col("bowler_key").isNotNull() & ~F.col("bowler").isin(*PLACEHOLDER_NAMES))
            .groupBy("match_id", "bowler_key").agg(F.count_if(F.col("is_wicket")).alias("w"),
                                                    F.sum("runs").alias("r"))
            .groupBy("match_id").agg(F.min_by("bowler_key", F.struct((-F.col("w")).alias("a"), F.col("r").alias("b"),
                                                                     F.col("bowler_key").alias("c"))).alias("best_bowler")))
    return (cur.select("match_id", "home_team", "away_team", "status", "winner")
            .join(runs, "match_id", "left").join(bat, "match_id", "left").join(bowl, "match_id", "left")
            .select("match_id", "home_team", "away_team", "status", "winner", "inn1_runs", "inn1_wickets",
                    "inn2_runs", "inn2_wickets", "top_scorer", "best_bowler"))


# Reference SQL (DuckDB) for the current match list, used to test match_info_current.
MATCH_INFO_CURRENT_SQL = r"""
SELECT match_id,
       regexp_replace(series, '^\s+|\s+$', '', 'g') AS series,
       CASE upper(regexp_replace(match_format, '^\s+|\s+$', '', 'g'))
            WHEN 'T20I' THEN 'T20' WHEN 'ONE-DAY' THEN 'ODI'
            ELSE upper(regexp_replace(match_format, '^\s+|\s+$', '', 'g')) END AS match_format,
       overs_per_side,
       regexp_replace(home_team, '^\s+|\s+$', '', 'g') AS home_team,
       regexp_replace(away_team, '^\s+|\s+$', '', 'g') AS away_team,
       batting_first,
       regexp_replace(venue, '^\s+|\s+$', '', 'g') AS venue,
       start_at, status, winner, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM match_info)
WHERE rn = 1
"""
