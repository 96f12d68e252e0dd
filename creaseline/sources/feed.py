"""Landed commentary-feed polls: classify each response and turn the newest
commentary entry into a normalized ball event.

A poll's body is parsed once into a Variant, which keeps JSON types exact:
an absent key, a JSON null and a value of the wrong kind stay distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.json_text import enclosed, is_number, last_key_wins, whole_value
from creaseline.operators.validation import is_blank
from creaseline.sources.topic import once

# Key defaults of a commentary entry, applied when a key is absent.
ENTRY_DEFAULTS = {
    "inningsId": 1, "overNumber": 0.0, "ballNbr": 0, "runs": 0, "isWicket": False,
    "batsmanName": "Unknown Batter", "bowlerName": "Unknown Bowler",
}
# Order in which uncoercible keys are reported.
COERCE_ORDER = ["overNumber", "runs", "isWicket", "inningsId", "ballNbr"]

#: The last millisecond of the year 9999.
LAST_MS = 253_402_300_799_999

OUTCOMES = ("transport_error", "http_error", "empty", "malformed", "ok")

_INT_TEXT = r"^\s*[+-]?\d+\s*$"
_FLOAT_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def scan_polls(polls: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Classify each poll and count its commentary entries.

    outcome: transport_error (no status), http_error (status outside
    200-299), empty (blank body, read as {}), malformed (not a JSON object)
    or ok. entry_count: length of commentaryList for ok/empty bodies, 0
    when absent, null or empty, null otherwise. Adds the parsed body
    ``_payload`` (Variant) for later steps.
    """
    keep = keep if keep is not None else ["poll_id", "match_id", "polled_at"]
    blank = F.col("body").isNull() | is_blank(F.col("body"))
    last_key_wins(polls.sparkSession)
    texts = polls.select(*keep, "http_status", blank.alias("_blank"),
                         once(F.when(blank, F.lit("{}")).otherwise(F.col("body")).alias("_text")))
    text = F.col("_text")
    parsed = (texts.select(*keep, "http_status", "_blank", "_text",
                           once(F.try_parse_json(enclosed(text)).alias("_parsed")))
              .select(*keep, "http_status", "_blank", once(whole_value(F.col("_parsed"), text).alias("_payload"))))
    root = F.schema_of_variant("_payload")
    listed = F.variant_get(F.col("_payload"), "$.commentaryList", "variant")
    list_kind = F.schema_of_variant(listed)
    outcome = (F.when(F.col("http_status").isNull(), F.lit("transport_error"))
               .when((F.col("http_status") < 200) | (F.col("http_status") > 299), F.lit("http_error"))
               .when(F.col("_blank"), F.lit("empty"))
               .when(root.isNull() | ~root.startswith("OBJECT"), F.lit("malformed"))
               .otherwise(F.lit("ok")))
    count = (F.when(list_kind.isNull() | (list_kind == F.lit("VOID")), F.lit(0))
             .when(list_kind.startswith("ARRAY"),
                   F.array_size(F.try_variant_get(listed, "$", "array<variant>"))))
    return parsed.select(*keep, outcome.alias("outcome"), "_payload").select(
        *keep, "outcome",
        F.when(F.col("outcome").isin("ok", "empty"), count).cast("int").alias("entry_count"),
        "_payload")


def _coerce_int(v: Column, k: Column, default: int | None) -> Column:
    """int(): numbers truncate toward zero, booleans count 1/0, integer text
    counts, an absent key takes the default; anything else is null."""
    text = F.try_variant_get(v, "$", "string")
    return (F.when(k.isNull(), F.lit(default))
            .when(k == F.lit("BIGINT"), F.try_variant_get(v, "$", "int"))
            .when(is_number(k), F.try_variant_get(v, "$", "double").try_cast("int"))
            .when(k == F.lit("BOOLEAN"), F.try_variant_get(v, "$", "boolean").cast("int"))
            .when((k == F.lit("STRING")) & text.rlike(_INT_TEXT), F.trim(text).try_cast("int")))


def _coerce_float(v: Column, k: Column, default: float | None) -> Column:
    """A number or numeric text; an absent key takes the default; anything else is null."""
    text = F.try_variant_get(v, "$", "string")
    return (F.when(k.isNull(), F.lit(default))
            .when(is_number(k), F.try_variant_get(v, "$", "double"))
            .when((k == F.lit("STRING")) & text.rlike(_FLOAT_TEXT), F.trim(text).try_cast("double")))


def _coerce_flag(v: Column, k: Column, default: bool) -> Column:
    text = F.lower(F.try_variant_get(v, "$", "string"))
    return (F.when(k.isNull(), F.lit(default))
            .when(k == F.lit("VOID"), F.lit(False))
            .when(k == F.lit("BOOLEAN"), F.try_variant_get(v, "$", "boolean"))
            .when(is_number(k), F.try_variant_get(v, "$", "double") != F.lit(0.0))
            .when((k == F.lit("STRING")) & text.isin("true", "false"), text == F.lit("true")))


def _name(v: Column, k: Column, default: str) -> Column:
    return (F.when(k.isNull() | (k == F.lit("VOID")), F.lit(default))
            .when(k == F.lit("STRING"), F.try_variant_get(v, "$", "string"))
            .when(k == F.lit("BOOLEAN"),
                  F.when(F.try_variant_get(v, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
            .when(is_number(k), F.try_variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def event_id(match_id: Column, innings: Column, over: Column, ball: Column) -> Column:
    """``match_id:innings:over:ball`` with the over as a plain decimal (12 -> 12.0, never 1.0E-4)."""
    return F.concat_ws(":", match_id, innings.cast("string"), plain_decimal(over), ball.cast("string"))


def plain_decimal(number: Column) -> Column:
    """The shortest decimal that reads back as the same double, never with an exponent."""
    shortest = number.cast("double").cast("string")
    sign, whole, fraction, power = (F.regexp_extract(shortest, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in range(1, 5))
    power, fraction = power.try_cast("int"), F.regexp_replace(fraction, "^0$", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), whole, fraction)
    padded = F.rpad(fraction, F.greatest(power, F.length(fraction)), "0")
    large = F.concat(whole, F.substring(padded, F.lit(1), power), F.lit("."),
                     F.coalesce(F.nullif(F.substring(padded, power + 1, F.length(padded)), F.lit("")), F.lit("0")))
    return F.when(shortest.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(shortest)


def normalize_entries(scanned: DataFrame, carry: tuple[str, ...] = ("polled_at",), every_poll: bool = False) -> DataFrame:
    """One normalized ball event per usable poll (outcome ok, entries > 0).

    Entry 0 of commentaryList is the newest ball. Keys are coerced as the
    producer does; an entry that cannot be coerced gets reason
    'uncoercible <key>' and null event columns. The columns in ``carry`` go
    along unchanged, with an underscore before their names. With ``every_poll``
    the other polls stay too; what their event columns hold means nothing.
    """
    usable = scanned if every_poll else scanned.filter((F.col("outcome") == F.lit("ok")) & (F.col("entry_count") > 0))
    entry = F.variant_get(F.col("_payload"), "$.commentaryList[0]", "variant")
    return _normalized(usable.select("poll_id", "match_id", "polled_at", *[F.col(c).alias(f"_{c}") for c in carry],
                                     once(entry.alias("_entry"))), [f"_{c}" for c in carry])


def every_entry(scanned: DataFrame) -> DataFrame:
    """All entries of usable polls: poll_id, match_id, polled_at, ``pos`` in the list and ``value`` (Variant)."""
    usable = scanned.filter((F.col("outcome") == F.lit("ok")) & (F.col("entry_count") > 0))
    listed = usable.select("poll_id", "match_id", "polled_at", F.variant_get(F.col("_payload"), "$.commentaryList", "variant").alias("_list"))
    return listed.lateralJoin(scanned.sparkSession.tvf.variant_explode(F.col("_list").outer()))


def normalize_every_entry(scanned: DataFrame) -> DataFrame:
    """All entries of usable polls, normalized like the newest.

    Adds ``_position`` in the list, ``_polled_at``, and ``_names_a_ball``: whether the entry is an object in
    which all three keys of a ball are present.
    """
    entries = every_entry(scanned)
    named = F.schema_of_variant("value").startswith("OBJECT")
    for key in ("inningsId", "overNumber", "ballNbr"):
        named = named & F.variant_get("value", f"$['{key}']", "variant").isNotNull()
    return _normalized(entries.select("poll_id", "match_id", "polled_at", F.col("pos").alias("_position"), F.col("polled_at").alias("_polled_at"),
                                      named.alias("_names_a_ball"), F.col("value").alias("_entry")), ["_position", "_polled_at", "_names_a_ball"])


def commentary_lines(scanned: DataFrame) -> DataFrame:
    """Entries of usable polls that say something at a known time: when (``said_ms``), the text and the ball's event id.

    Entries whose text is blank or whose time is no whole number of milliseconds up to the year 9999 are left out.
    The event id is null unless the entry itself names innings, over and ball.
    """
    keys = ("commText", "timestamp", "inningsId", "overNumber", "ballNbr")
    get = {k: F.variant_get("value", f"$['{k}']", "variant") for k in keys}
    parts = (every_entry(scanned).filter(F.schema_of_variant("value").startswith("OBJECT"))
             .select("poll_id", "match_id", "polled_at", "pos",
                     once(*[get[k].alias(f"_v_{k}") for k in keys], *[F.schema_of_variant(get[k]).alias(f"_k_{k}") for k in keys])))
    v, kind = ({k: F.col(f"_{part}_{k}") for k in keys} for part in "vk")
    time = F.when(is_number(kind["timestamp"]), F.try_variant_get(v["timestamp"], "$", "decimal(38,18)"))
    text = F.when(kind["commText"] == F.lit("STRING"), F.try_variant_get(v["commText"], "$", "string"))
    innings, ball = (_coerce_int(v[k], kind[k], None) for k in ("inningsId", "ballNbr"))
    over = _coerce_float(v["overNumber"], kind["overNumber"], None)
    lines = parts.select("poll_id", "match_id", "polled_at", "pos", time.alias("_time"), text.alias("text"),
                         innings.alias("_innings"), over.alias("_over"), ball.alias("_ball"))
    named = F.col("_innings").isNotNull() & F.col("_over").isNotNull() & F.col("_ball").isNotNull()
    return (lines.filter(F.col("_time").between(1, LAST_MS) & (F.col("_time") == F.floor("_time")) & ~is_blank(F.col("text")))
            .select("poll_id", "match_id", "polled_at", "pos", F.col("_time").cast("long").alias("said_ms"), "text",
                    F.when(named, event_id(F.col("match_id"), F.col("_innings"), F.col("_over"), F.col("_ball"))).alias("event_id")))


def _normalized(e: DataFrame, carried: list[str]) -> DataFrame:
    keys = list(ENTRY_DEFAULTS)
    get = {k: F.variant_get(F.col("_entry"), f"$['{k}']", "variant") for k in keys}
    parts = e.select("poll_id", "match_id", "polled_at", *carried,
                     once(*[get[k].alias(f"_v_{k}") for k in keys],
                          *[F.schema_of_variant(get[k]).alias(f"_k_{k}") for k in keys]))
    v = {k: F.col(f"_v_{k}") for k in keys}
    t = {k: F.col(f"_k_{k}") for k in keys}
    coerced = parts.select(
        "poll_id", "match_id", "polled_at", *carried,
        _coerce_int(v["inningsId"], t["inningsId"], 1).alias("innings"),
        _coerce_int(v["ballNbr"], t["ballNbr"], 0).alias("ball"),
        _coerce_int(v["runs"], t["runs"], 0).alias("runs"),
        _coerce_float(v["overNumber"], t["overNumber"], 0.0).alias("over"),
        _coerce_flag(v["isWicket"], t["isWicket"], False).alias("is_wicket"),
        _name(v["batsmanName"], t["batsmanName"], ENTRY_DEFAULTS["batsmanName"]).alias("batsman"),
        _name(v["bowlerName"], t["bowlerName"], ENTRY_DEFAULTS["bowlerName"]).alias("bowler"),
    )
    column_of = {"inningsId": "innings", "ballNbr": "ball", "runs": "runs", "overNumber": "over",
                 "isWicket": "is_wicket"}
    reason = F.coalesce(*[F.when(F.col(column_of[k]).isNull(), F.lit(f"uncoercible {k}")) for k in COERCE_ORDER],
                        F.lit("ok"))
    ok = reason == F.lit("ok")

    def keep(c):
        return F.when(ok, c)
    return coerced.select(
        "poll_id",
        reason.alias("reason"),
        keep(event_id(F.col("match_id"), F.col("innings"), F.col("over"), F.col("ball"))).alias("event_id"),
        keep(F.col("match_id")).alias("match_id"),
        keep(F.col("innings")).alias("innings"),
        keep(F.col("over")).alias("over"),
        keep(F.col("ball")).alias("ball"),
        keep(F.col("batsman")).alias("batsman"),
        keep(F.col("bowler")).alias("bowler"),
        keep(F.col("runs")).alias("runs"),
        keep(F.col("is_wicket")).alias("is_wicket"),
        keep(F.col("runs").isin(4, 6)).alias("is_boundary"),
        keep(F.col("runs") == 0).alias("is_dot"),
        keep(F.lit("legal")).alias("delivery_type"),
        keep(F.unix_millis("polled_at")).alias("timestamp"),
        *carried,
    )


def range_reject(events: DataFrame) -> Column:
    """The producer's range rules on a normalized event, first broken rule or null."""
    return F.coalesce(
        F.when(is_blank(F.col("match_id")), F.lit("match_id cannot be empty")),
        F.when(F.col("innings") <= 0, F.lit("innings must be positive")),
        F.when(F.col("ball") < 0, F.lit("ball cannot be negative")),
        F.when(F.col("runs") < 0, F.lit("runs cannot be negative")),
        F.when(F.col("timestamp") <= 0, F.lit("timestamp must be positive epoch milliseconds")),
    )
