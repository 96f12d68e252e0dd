"""Near-duplicate documents by SimHash fingerprints a few bits apart, found exactly.

Two fingerprints that differ in three bits meet half-way: drop a block that holds one of the
bits, and the rest differs in two, so changing one bit on each side gives the same value. Every
fingerprint therefore emits all values within one bit of itself, once without each block, and
fingerprints that share a value are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.common import documents, narrowed, saved, ships_with_tasks
from creaseline.llm.components import connected_components

SHINGLE, DISTANCE, SEED = 3, 3, 42
WORD = re.compile(rb"[^\x20\x09-\x0D]+")

ships_with_tasks(__name__)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64 bits, each set if it is set in more than half the hashes of the text's word shingles.

    Shorter texts have one shingle, their whole word sequence; texts without words have zero.
    """
    words = WORD.findall((text or "").encode().lower())  # bytes: lowers A-Z only
    if not words:
        return 0
    grams = [words] if len(words) < shingle else zip(*(words[i:] for i in range(shingle)), strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams], ">u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[part:part + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every row, the fingerprint as a signed 64-bit integer."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            values = np.array([fingerprint(t.as_py(), shingle) for t in texts], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(values)], names=["doc_id", "text_hash", "fingerprint"])

    return narrowed(docs).withColumn("text_hash", F.xxhash64("text")).mapInArrow(hashed, "doc_id long, text_hash long, fingerprint long")


def half_way_values(distance: int, blocks: int = 3) -> Column:
    """All values within half of ``distance`` bits of column ``fingerprint``.

    For an odd distance the values lack one of ``blocks`` blocks of bits, each block in turn:
    among the bits that differ, one lies in some block, and the others can be halved.
    """
    changes = {0}
    for _ in range(distance // 2):
        changes |= {c ^ (1 << bit) for c in changes for bit in range(64)}
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << 64) - 1 - (1 << b) + (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)] if distance % 2 else [(1 << 64) - 1]
    signed = lambda x: F.lit(x - (1 << 64) if x >> 63 else x)
    return F.array(*(F.col("fingerprint").bitwiseAND(signed(mask)).bitwiseXOR(signed(c))
                     for mask in masks for c in sorted({c & mask for c in changes})))


def fingerprint_links(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints that differ in at most ``distance`` bits.

    Equal fingerprints are merged first, so copies of a document add no pairs. A fingerprint has
    a bounded number of values within the distance, hence at most that many links.

    Spark judges sizes by the fingerprints, of which each yields over a hundred values. So the number
    of tasks is set, and a merge join is asked for: a broadcast would gather all values on the driver.
    """
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = fingerprints.select("fingerprint").repartition(tasks, "fingerprint").distinct()
    values = distinct.select("fingerprint", F.explode(half_way_values(distance)).alias("value"))
    a, b = (values.select("value", F.col("fingerprint").alias(name)) for name in "ab")
    return a.join(b.hint("merge"), "value").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Every row's fingerprint and the component of near-duplicates that it belongs to.

    ``component_id`` is the smallest doc_id reachable over links of at most ``distance`` bits; it
    is null where all of them are null. ``text_hash`` tells rows with equal ids apart. Documents
    without words have fingerprint zero and are linked like any other.
    """
    rows = saved(with_fingerprints(docs, shingle), "fingerprints")
    merged = connected_components(fingerprint_links(rows, distance)).withColumnRenamed("node", "fingerprint")
    nodes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("low")).join(merged, "fingerprint", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = nodes.groupBy("component").agg(F.min("low").alias("component_id"))
    return rows.join(nodes.join(lowest, "component").select("fingerprint", "component", "component_id"), "fingerprint")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The documents without near-duplicates: of each component the row with the smallest id, then text hash.

    Rows without an id stay only where their whole component has none. All columns are kept.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    chosen = near_duplicates(docs, shingle, distance).groupBy("component").agg(first).select("first.doc_id", "first.text_hash")
    # Both steps go by the same plain columns, so the texts move once.
    keys = {"_text_hash": F.col("text_hash"), "_id": F.coalesce("doc_id", F.lit(0)), "_no_id": F.col("doc_id").isNull()}
    kept = docs.withColumns(keys | {"_text_hash": F.xxhash64("text")}).join(chosen.select(*(c.alias(n) for n, c in keys.items())), [*keys], "left_semi")
    return kept.dropDuplicates([*keys, "text"]).select(*docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(documents(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
