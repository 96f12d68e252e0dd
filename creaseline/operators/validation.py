"""Event checks: the producer's schema check on raw values, and the reject
rules applied to decoded topic records.

Rejected inputs are kept with a stage and reason instead of being dropped,
so that faults in the producer stay visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.json_text import enclosed, is_number, last_key_wins, number_text, whole_value
from creaseline.schemas import EVENT_FIELDS
from creaseline.sources.topic import decode_values, once, value_text

# Whitespace-only test matching Python's str.strip(): Unicode white space plus
# the information separators U+001C..U+001F.
_BLANK = r"(?U)^[\s\x{1c}-\x{1f}]*$"

# Expected JSON kind per field in the producer's check, with the word used in
# its messages.
FIELD_KINDS = {
    "event_id": "str", "match_id": "str", "innings": "int", "over": "float-compatible",
    "ball": "int", "batsman": "str", "bowler": "str", "runs": "int",
    "is_wicket": "bool", "is_boundary": "bool", "is_dot": "bool",
    "delivery_type": "str", "timestamp": "int",
}

# Required fields of a decoded event, in the order they are reported missing.
REQUIRED_DECODED = ["event_id", "match_id", "innings", "over", "ball", "runs", "timestamp"]

ACCEPTED = "ok"


def is_blank(c: Column) -> Column:
    return c.rlike(_BLANK)


def _kind_ok(field: str, schema: Column) -> Column:
    kind = FIELD_KINDS[field]
    if kind == "str":
        return schema == F.lit("STRING")
    if kind == "int":
        # Integers beyond 64 bits are parsed as other numbers; their text tells them from 1.0.
        written = number_text(F.col("_raw"), field, F.col(f"_f_{field}"))
        return schema.isin("BIGINT", "BOOLEAN") | (is_number(schema) & written.rlike("^-?[0-9]+$"))
    if kind == "bool":
        return schema == F.lit("BOOLEAN")
    return is_number(schema) | (schema == F.lit("BOOLEAN"))


def _as_number(field: Column, schema: Column) -> Column:
    """An int-compatible JSON value as a number, true=1 and false=0."""
    return (F.when(schema == F.lit("BOOLEAN"),
                   F.try_variant_get(field, "$", "boolean").cast("double"))
            .otherwise(F.try_variant_get(field, "$", "double")))


def validate_event_schema(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The producer's event check on each raw value.

    Walks the 13 fields in order: absent -> 'missing field: f', wrong JSON
    type -> 'invalid type for f: expected t'. Then the range rules. JSON
    null counts as a wrong type; a value that is not one whole JSON object is
    'malformed'. A repeated key takes its last value. Returns ``keep`` columns
    plus valid and reason.
    """
    keep = keep if keep is not None else ["partition", "offset"]
    last_key_wins(messages.sparkSession)
    raw = F.col("_raw")
    df = (messages.select(*keep, once(value_text("value").alias("_raw")))
          .select(*keep, "_raw", once(F.try_parse_json(enclosed(raw)).alias("_parsed")))
          .select(*keep, "_raw", once(whole_value(F.col("_parsed"), raw).alias("_v"))))
    fields = {f: F.variant_get(F.col("_v"), f"$['{f}']", "variant") for f in EVENT_FIELDS}
    df = df.select(
        *keep, "_raw",
        F.schema_of_variant(F.col("_v")).alias("_root"),
        *[fields[f].alias(f"_f_{f}") for f in EVENT_FIELDS],
    ).select(
        *keep, "_raw", "_root", *[f"_f_{f}" for f in EVENT_FIELDS],
        *[F.schema_of_variant(F.col(f"_f_{f}")).alias(f"_t_{f}") for f in EVENT_FIELDS],
    )
    checks = [F.when(F.col("_root").isNull() | ~F.col("_root").startswith("OBJECT"), F.lit("malformed"))]
    for f in EVENT_FIELDS:
        t = F.col(f"_t_{f}")
        checks.append(F.when(t.isNull(), F.lit(f"missing field: {f}")))
        checks.append(F.when(~_kind_ok(f, t),
                             F.lit(f"invalid type for {f}: expected {FIELD_KINDS[f]}")))
    num = {f: _as_number(F.col(f"_f_{f}"), F.col(f"_t_{f}")) for f in ("innings", "ball", "runs", "timestamp")}
    checks += [
        F.when(is_blank(F.try_variant_get(F.col("_f_match_id"), "$", "string")), F.lit("match_id cannot be empty")),
        F.when(num["innings"] <= 0, F.lit("innings must be positive")),
        F.when(num["ball"] < 0, F.lit("ball cannot be negative")),
        F.when(num["runs"] < 0, F.lit("runs cannot be negative")),
        F.when(num["timestamp"] <= 0, F.lit("timestamp must be positive epoch milliseconds")),
    ]
    reason = F.coalesce(*checks, F.lit(ACCEPTED))
    return df.select(*keep, reason.alias("reason")).select(
        *keep, (F.col("reason") == F.lit(ACCEPTED)).alias("valid"), "reason")


def reject_reason(decoded: DataFrame) -> DataFrame:
    """Give each decoded record its stage and the first reject rule it breaks.

    'malformed' when all 13 fields are null; 'missing f' for the first null
    required field; then match id blank, innings <= 0, ball < 0, runs < 0,
    timestamp <= 0. Accepted records get reason 'ok' and a null stage.
    """
    all_null = None
    for f in EVENT_FIELDS:
        cond = F.col(f).isNull()
        all_null = cond if all_null is None else (all_null & cond)
    decode_checks = [F.when(all_null, F.lit("malformed"))]
    decode_checks += [F.when(F.col(f).isNull(), F.lit(f"missing {f}")) for f in REQUIRED_DECODED]
    validate_checks = [
        F.when(is_blank(F.col("match_id")), F.lit("match_id cannot be empty")),
        F.when(F.col("innings") <= 0, F.lit("innings must be positive")),
        F.when(F.col("ball") < 0, F.lit("ball cannot be negative")),
        F.when(F.col("runs") < 0, F.lit("runs cannot be negative")),
        F.when(F.col("timestamp") <= 0, F.lit("timestamp must be positive epoch milliseconds")),
    ]
    decode_reason = F.coalesce(*decode_checks)
    validate_reason = F.coalesce(*validate_checks)
    return decoded.select(
        "*",
        F.when(decode_reason.isNotNull(), F.lit("decode"))
        .when(validate_reason.isNotNull(), F.lit("validate")).alias("stage"),
        F.coalesce(decode_reason, validate_reason, F.lit(ACCEPTED)).alias("reason"),
    )


def classify_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode topic records and attach stage and reason to each."""
    keep = keep if keep is not None else ["partition", "offset", "timestamp"]
    renamed = messages.withColumnRenamed("timestamp", "broker_ts") if "timestamp" in keep else messages
    keep2 = ["broker_ts" if k == "timestamp" else k for k in keep]
    return reject_reason(decode_values(renamed, keep2))


def accepted_events(messages: DataFrame) -> DataFrame:
    """Accepted ball events of the topic with partition, offset and broker_ts."""
    return classify_messages(messages).filter(F.col("reason") == F.lit(ACCEPTED))


def with_raw_rejects(classified: DataFrame) -> DataFrame:
    """Keep the raw value of rejects only: it is most of a record, and accepted events have its fields."""
    return classified.withColumn("raw", F.when(F.col("reason") != F.lit(ACCEPTED), F.col("raw")))
