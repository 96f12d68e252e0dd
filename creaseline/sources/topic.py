"""The ball-event topic: decoding record values and encoding ball rows as records.

Records have the Kafka source layout (key, value, topic, partition, offset,
timestamp, timestampType), so the same code reads a Kafka stream, a file
stream or a landed Parquet table of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.json_text import parse_fields, string_field, whole_fields
from creaseline.schemas import BALL_EVENT, EVENT_FIELDS

DEFAULT_TOPIC = "live.ball.events"
TEXT_FIELDS = [f.name for f in BALL_EVENT.fields if f.dataType.simpleString() == "string"]


def value_text(value: Column | str = "value") -> Column:
    """Record bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def decode_values(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse each record value into the 13 typed ball-event fields.

    A field is null when absent, JSON null, or of the wrong JSON type
    (integers must be JSON integers in range, flags JSON booleans, texts JSON
    strings or numbers); a value that is not one whole JSON object gives all
    13 fields null. A repeated key takes its last value. Keeps the columns in
    ``keep`` (default partition and offset) and adds ``raw`` (value text).
    """
    keep = keep if keep is not None else ["partition", "offset"]
    text = messages.select(*keep, once(value_text("value").alias("raw")))
    raw = F.col("raw")
    parsed = text.select(*keep, "raw", once(parse_fields(raw, BALL_EVENT).alias("_parsed")))
    event = parsed.select(*keep, "raw", once(whole_fields(F.col("_parsed"), raw).alias("_e")))
    return event.select(*keep, "raw", once(*[
        (string_field(raw, f, F.col("_e")[f]) if f in TEXT_FIELDS else F.col("_e")[f]).alias(f)
        for f in EVENT_FIELDS]))


def once(*named: Column) -> Column:
    """Evaluate expensive expressions (JSON parsing) exactly once per row.

    The columns come out of a one-row ``inline`` generator. Filters on
    anything derived from them cannot be pushed below a generator, so
    Catalyst never copies the parse into each predicate that reads a field.
    """
    return F.inline(F.array(F.struct(*named)))


def encode_records(balls: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Stored ball rows as topic records: key = match id, value = JSON event.

    The value holds exactly the 13 event keys, with the timestamp as epoch
    milliseconds, so decoding it gives the row back.
    """
    event = F.struct(
        *[F.col(f) for f in EVENT_FIELDS if f != "timestamp"],
        F.unix_millis(F.col("timestamp")).alias("timestamp"),
    )
    return balls.select(
        "event_id",
        F.lit(topic).alias("topic"),
        F.encode(F.col("match_id"), "UTF-8").alias("key"),
        F.encode(F.to_json(event, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
    )


def write_records(records: DataFrame, path: str | None = None, fmt: str = "parquet",
                  options: dict | None = None, mode: str = "append") -> None:
    """Publish records: to Kafka with ``fmt='kafka'`` (brokers in options),
    else as files carrying topic, key and value columns."""
    writer = records.select("topic", "key", "value").write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode(mode).save(path)


def kafka_records(spark, brokers: str, topic: str = DEFAULT_TOPIC, starting_offsets: str = "latest",
                  options: dict | None = None) -> DataFrame:
    """Subscribe to the ball-event topic as a stream of records.

    Needs the Spark Kafka connector on the classpath. Starts from the latest
    offsets on first start, like the live job; afterwards offsets come from
    the query's checkpoint.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()
