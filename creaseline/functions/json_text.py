"""Strict reading of JSON texts: one whole value, with the types it was written in.

Spark's JSON parsers stop after the first value and ignore what follows it. Here a text is put
into a list ahead of a checksum of itself, so that the checksum only comes second in the list
where the text before it is exactly one JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: How a text begins or looks that may come from a JSON value other than a string.
_NOT_SURELY_STRING = r"(?s)^(true$|false$|[\[{]|-?[0-9]+[.eE][0-9.eE+-]+$)"


def last_key_wins(spark: SparkSession) -> None:
    """Let a repeated key of a JSON object take its last value, as usual, instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def enclosed(text: Column) -> Column:
    """The list to parse with ``try_parse_json``; read the result with ``whole_value``."""
    return F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]"))


def whole_value(parsed: Column, text: Column) -> Column:
    """The parsed text as a Variant, null where the text isn't one JSON value."""
    return F.when(F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text),
                  F.try_variant_get(parsed, "$[0]", "variant"))


def parse_fields(text: Column, fields: T.StructType) -> Column:
    """A list of structs to read with ``whole_fields``."""
    end = F.concat(F.lit(',{"end of text":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    element = T.StructType(fields.fields + [T.StructField("end of text", T.LongType())])
    return F.from_json(F.concat(F.lit("["), text, end), T.ArrayType(element), STRICT)


def whole_fields(parsed: Column, text: Column) -> Column:
    """The struct of a text that is one JSON object, else null."""
    return F.when(F.try_element_at(parsed, F.lit(2))["end of text"] == F.xxhash64(text),
                  F.try_element_at(parsed, F.lit(1)))


def is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")


def number_text(text: Column, field: str, value: Column) -> Column:
    """A field's number as it is written in the text, such as 12.50."""
    written = F.regexp_extract(text, rf'(?s).*"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    number = F.try_variant_get(value, "$", "double")
    return F.when(written.try_cast("double") == number, written).otherwise(F.try_variant_get(value, "$", "string"))


def string_field(text: Column, field: str, value: Column) -> Column:
    """A string field that ``from_json`` gave: strings as they are, numbers as written, else null.

    ``from_json`` also turns flags, lists and objects into text. Only a value that looks like
    one of these is parsed again for its type.
    """
    typed = F.from_json(text, T.StructType([T.StructField(field, T.VariantType())]), STRICT)[field]
    kind = F.schema_of_variant(typed)
    checked = F.when(kind == "STRING", value).when(is_number(kind), number_text(text, field, typed))
    return F.when(value.rlike(_NOT_SURELY_STRING), checked).otherwise(value)
