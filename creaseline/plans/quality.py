"""Data-quality jobs over the topic, the feed and the stored collections:
consistency, duplicates, corrections, lateness, skew, volume and health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creaseline.functions.numeric import round_exact
from creaseline.operators.dedup import ARRIVAL_ORDER
from creaseline.operators.scan import ordered_scan
from creaseline.operators.validation import ACCEPTED, classify_messages
from creaseline.plans import common
from creaseline.sources.feed import event_id as format_event_id, scan_polls
from creaseline.sources.topic import value_text


def _zero_long(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def _in_unit_interval(c: str):
    return (F.col(c) >= 0) & (F.col(c) <= 1)


def _hour(ts):
    """Truncate a timestamp to its UTC hour, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def _no_null(flag: str):
    return F.coalesce(F.col(flag), F.lit(False))


def event_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted topic events whose id or delivery flags disagree with their own fields."""
    acc = common.accepted(spark, tables_dir)
    checked = acc.select(
        "partition", "offset", "event_id", "match_id",
        (F.col("event_id") == format_event_id(F.col("match_id"), F.col("innings"), F.col("over"), F.col("ball")))
        .alias("id_ok"),
        (_no_null("is_boundary") == F.col("runs").isin(4, 6)).alias("boundary_ok"),
        (_no_null("is_dot") == (F.col("runs") == 0)).alias("dot_ok"))
    return checked.filter(~(F.col("id_ok") & F.col("boundary_ok") & F.col("dot_ok")))


def message_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event_id carried by two or more accepted records, and whether the copies agree."""
    msgs = common.messages(spark, tables_dir)
    acc = (classify_messages(msgs, keep=["partition", "offset", "timestamp", "value"])
           .filter(F.col("reason") == F.lit(ACCEPTED)))
    outcome = F.struct("runs", _no_null("is_wicket").alias("w"), _no_null("is_boundary").alias("b"),
                       _no_null("is_dot").alias("d"))
    g = acc.groupBy("event_id").agg(
        F.min_by("match_id", F.struct(*ARRIVAL_ORDER)).alias("match_id"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("partition", "offset").alias("distinct_offsets"),
        F.count_distinct(F.sha2(F.col("value"), 256)).alias("distinct_values"),
        (F.min(outcome) != F.max(outcome)).alias("outcome_changed"),
        F.min("broker_ts").alias("first_arrival"),
    ).filter(F.col("copies") >= 2)
    stored = common.stored_balls(spark, tables_dir).select("event_id", F.lit(True).alias("already_stored"))
    return g.join(stored, "event_id", "left").select(
        "event_id", "match_id", "copies", "distinct_offsets", "distinct_values", "outcome_changed",
        F.coalesce(F.col("already_stored"), F.lit(False)).alias("already_stored"), "first_arrival")


def late_ball_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balls republished with a different outcome, one row per distinct outcome."""
    acc = common.accepted(spark, tables_dir).select(
        "event_id", "runs", _no_null("is_wicket").alias("is_wicket"), _no_null("is_boundary").alias("is_boundary"),
        _no_null("is_dot").alias("is_dot"), F.lit(1).alias("prio"), "broker_ts", "partition", "offset")
    # Only ids that also arrived on the topic can carry a second outcome.
    stored = common.stored_balls(spark, tables_dir).join(
        acc.select("event_id").distinct(), "event_id", "left_semi").select(
        "event_id", "runs", "is_wicket", "is_boundary", "is_dot", F.lit(0).alias("prio"),
        F.lit(None).cast("timestamp").alias("broker_ts"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"))
    outcome = ["event_id", "runs", "is_wicket", "is_boundary", "is_dot"]
    per = acc.unionByName(stored).groupBy(*outcome).agg(
        F.min(F.struct("prio", "broker_ts", "partition", "offset")).alias("_first"),
        F.min(F.when(F.col("prio") == 1, F.col("broker_ts"))).alias("_seen"),
        F.max(F.col("prio") == 0).alias("_stored"))
    # One row per distinct outcome of an event: a handful of rows per group.
    w = Window.partitionBy("event_id")
    return (per.withColumn("_n", F.count(F.lit(1)).over(w))
            .withColumn("_kept", F.min("_first").over(w))
            .filter(F.col("_n") >= 2)
            .select(*outcome, F.when(F.col("_stored"), F.lit(None).cast("timestamp")).otherwise(F.col("_seen"))
                    .alias("first_seen"), (F.col("_first") == F.col("_kept")).alias("kept")))


def message_lateness_profile(spark: SparkSession, tables_dir: str, late_ms: int = 600000) -> DataFrame:
    """How late accepted events reach the topic, per hour of broker time."""
    acc = common.accepted(spark, tables_dir)
    lag = F.unix_millis("broker_ts") - F.col("timestamp")
    return acc.select(_hour(F.col("broker_ts")).alias("hour"), lag.alias("lag_ms")).groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"), F.max("lag_ms").alias("max_lag_ms"),
        F.count_if(F.col("lag_ms") > late_ms).alias("late_messages"),
        F.count_if(F.col("lag_ms") < 0).alias("negative_lags"))


def partition_key_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic partition and key with each key's share of the table and partition."""
    msgs = common.messages(spark, tables_dir)
    g = msgs.groupBy("partition", value_text("key").alias("key_text")).agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    total = g.select(F.sum("records")).scalar()
    per_partition = g.groupBy("partition").agg(F.sum("records").alias("_pn"))
    return g.join(per_partition, "partition").select(
        "partition", "key_text", "records", (F.col("records") / total).alias("share"),
        (F.col("records") / F.col("_pn")).alias("partition_share"), "min_offset", "max_offset")


def ingest_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly topic records (accepted / rejected, matches) and feed polls (all / ok)."""
    cls = classify_messages(common.messages(spark, tables_dir), keep=["partition", "offset", "timestamp"])
    topic = cls.groupBy(_hour(F.col("broker_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason") == ACCEPTED).alias("accepted"),
        F.count_if(F.col("reason") != ACCEPTED).alias("rejected"),
        F.count_distinct(F.when(F.col("reason") == ACCEPTED, F.col("match_id"))).alias("distinct_matches"))
    polls = scan_polls(common.polls(spark, tables_dir)).groupBy(_hour(F.col("polled_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("polls"), F.count_if(F.col("outcome") == "ok").alias("ok_polls"))
    j = topic.join(polls, "hour", "full_outer")
    z = _zero_long
    return j.select("hour", z("records"), z("accepted"), z("rejected"), z("distinct_matches"), z("polls"),
                    z("ok_polls"))


def feed_poll_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per polled match: polls by outcome, first and last poll, longest wait between ok polls."""
    scanned = scan_polls(common.polls(spark, tables_dir)).drop("_payload")
    counts = scanned.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("polls"),
        *[F.count_if(F.col("outcome") == o).alias(n) for o, n in
          [("ok", "ok_polls"), ("empty", "empty_polls"), ("malformed", "malformed_polls"),
           ("http_error", "http_errors"), ("transport_error", "transport_errors")]],
        F.min("polled_at").alias("first_poll_at"), F.max("polled_at").alias("last_poll_at"))
    ok = scanned.filter(F.col("outcome") == "ok").select("match_id", "poll_id", "polled_at")
    gaps = ordered_scan(ok, ["match_id"], ["polled_at", "poll_id"], previous=["polled_at"]).groupBy("match_id").agg(
        F.max((F.unix_micros("polled_at") - F.unix_micros("prev_polled_at")) / F.lit(1e6)).alias("max_ok_gap_seconds"))
    return counts.join(gaps, "match_id", "left")


def analytics_doc_audit(spark: SparkSession, tables_dir: str, overs: int = 20) -> DataFrame:
    """Internal consistency checks of each stored analytics document."""
    d = common.documents(spark, tables_dir).select(
        "match_id", "pressure_index", F.col("win_probability.home").alias("home"),
        F.col("win_probability.away").alias("away"), "current_run_rate", "projected_score", "momentum_state",
        "commentary",
        (F.lit(1.0) - F.col("win_probability.home")).alias("_away_raw"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(1.0) - F.col("pressure_index") / F.lit(100.0))).alias("_h"),
        (F.col("current_run_rate") * F.lit(float(overs))).alias("_p"))
    prefix = F.concat(F.lit("Over momentum: "), F.col("momentum_state"), F.lit(". Runs: "))
    rest = F.substr(F.col("commentary"), F.length(prefix) + 1)
    out = d.select(
        "match_id",
        F.coalesce(_in_unit_interval("home") & _in_unit_interval("away") & (round_exact("_away_raw", 4) == F.col("away")),
                   F.lit(False)).alias("prob_ok"),
        F.coalesce((F.col("pressure_index") >= 0) & (F.col("pressure_index") <= 100)
                   & (F.col("home") == round_exact("_h", 4)), F.lit(False)).alias("pressure_ok"),
        F.coalesce(F.col("projected_score") == round_exact("_p", 1), F.lit(False)).alias("projection_ok"),
        F.coalesce(F.col("commentary").startswith(prefix) & rest.rlike(r"^-?[0-9]+/-?[0-9]+\.\z"),
                   F.lit(False)).alias("commentary_ok"))
    return out.withColumn("all_ok", F.col("prob_ok") & F.col("pressure_ok") & F.col("projection_ok")
                          & F.col("commentary_ok"))


def stale_analytics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents older than their match's newest ball to date."""
    docs = common.documents(spark, tables_dir).select("match_id", "last_updated")
    balls = common.balls(spark, tables_dir).select("match_id", "timestamp")
    j = balls.join(docs, "match_id")
    return j.groupBy("match_id", "last_updated").agg(
        F.max("timestamp").alias("newest_ball_at"),
        F.count_if(F.col("timestamp") > F.col("last_updated")).alias("balls_after"),
    ).filter(F.col("last_updated") < F.col("newest_ball_at")).select(
        "match_id", "last_updated", "newest_ball_at", "balls_after")


# Reference SQL (DuckDB) for the document audit; printf('%.Nf') rounds the exact
# binary value half-to-even, like round_exact.
ANALYTICS_DOC_AUDIT_SQL = r"""
WITH d AS (
  SELECT match_id, pressure_index, win_probability.home AS home, win_probability.away AS away,
         current_run_rate, projected_score, momentum_state, commentary
  FROM analytics_docs
), c AS (
  SELECT match_id,
    coalesce(home BETWEEN 0 AND 1 AND away BETWEEN 0 AND 1
             AND printf('%.4f', 1.0::DOUBLE - home)::DOUBLE = away, false) AS prob_ok,
    coalesce(pressure_index BETWEEN 0 AND 100
             AND home = printf('%.4f', greatest(0.0::DOUBLE, least(1.0::DOUBLE,
                                        1.0::DOUBLE - pressure_index / 100.0::DOUBLE)))::DOUBLE, false) AS pressure_ok,
    coalesce(projected_score = printf('%.1f', current_run_rate * 20.0::DOUBLE)::DOUBLE, false) AS projection_ok,
    coalesce(regexp_full_match(commentary, 'Over momentum: ' || momentum_state || '\. Runs: -?[0-9]+/-?[0-9]+\.'),
             false) AS commentary_ok
  FROM d
)
SELECT *, prob_ok AND pressure_ok AND projection_ok AND commentary_ok AS all_ok FROM c
"""
