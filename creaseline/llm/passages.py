"""Remove passages that occur more than once anywhere in a corpus, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts somewhere else. Sorting
all suffixes of a large corpus would move each byte many times, so only suffixes at anchors are
sorted. Every string of ``length`` bytes has one anchor, the place in it where the hash of the
next ``GRAM`` bytes is least. Equal strings have equal anchors, hence:

1. The strings around one anchor lie together in its context. A context that occurs twice is
   repeated as a whole, which a count by hash shows.
2. Contexts that share the bytes at their anchor and differ elsewhere lie at the edges of
   repeated passages. What follows and what precedes these anchors is put in suffix order, and
   the common prefixes of neighbours tell which strings are equal.

A passage common to very many documents has anchors with more contexts than one task should sort.
Their strings are dealt by how far before the anchor they start. Those that start at nearly the
same distance share nearly all their bytes if they are equal, so these bytes part the crowd.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from creaseline.llm.common import documents, saved, ships_with_tasks
from creaseline.llm.suffixes import suffix_order

LENGTH, GRAM = 200, 32
#: Bytes looked at together: positions within take 20 bits beside a hash.
STRETCH = 1 << 20
#: An anchor with more contexts than this is parted, first by ranges of so many starts, then by single starts.
CROWD, PARTS = 1000, (13, 1)

ships_with_tasks(__name__)


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def anchored_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts whose strings of ``length`` bytes share an anchor: first, last, anchor and the hash there.

    Of several equal hashes the first counts. ``data`` must not exceed STRETCH bytes.
    """
    count = len(data) - GRAM + 1
    mixed = np.zeros(count, np.uint64)
    for at in range(0, GRAM, 8):
        words = np.ndarray((count,), "<u8", data, at, (1,))
        mixed = (mixed ^ (mixed >> np.uint64(31)) ^ words) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    places = np.uint64(STRETCH - 1)
    anchors = (least_of((mixed & ~places) | np.arange(count, dtype=np.uint64), length - GRAM + 1) & places).astype(np.int64)
    cuts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    first, last = np.append(0, cuts), np.append(cuts, len(anchors)) - 1
    return first, last, anchors[first], mixed[anchors[first]].view(np.int64)


def text_runs(data: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``anchored_runs`` of a text of any size, in overlapping stretches."""
    for start in range(0, len(data) - length + 1, STRETCH - length + 1):
        first, last, anchor, gram = anchored_runs(data[start:start + STRETCH], length)
        yield first + start, last + start, anchor + start, gram


ANCHORS = "gram long, context long, text_hash long, first long, strings long, before long, copies long"


def anchor_rows(gram: np.ndarray, context: np.ndarray, key: np.ndarray, first: np.ndarray, strings: np.ndarray, before: np.ndarray) -> pa.RecordBatch:
    """Rows of ANCHORS, in which contexts that occur several times are settled at once.

    One row stands for them with ``copies`` 2, and the others get 3 and an arbitrary ``gram``, so
    that a passage common to very many documents doesn't burden one task.
    """
    order = np.lexsort((context, gram))
    new = np.ones(len(order), bool)
    new[1:] = (gram[order][1:] != gram[order][:-1]) | (context[order][1:] != context[order][:-1])
    copies = np.ones(len(order), np.int64)
    copies[order] = np.where(new, np.where(np.append(~new[1:], False), 2, 1), 3)
    gram = np.where(copies == 3, key ^ (first * 0x9E3779B1), gram)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (gram, context, key, first, strings, before, copies)],
                                      names=[c.split()[0] for c in ANCHORS.split(", ")])


def text_anchors(docs: DataFrame, length: int) -> DataFrame:
    """Each text's anchors: hashes of the bytes there and of the whole context, where the context's first string starts,
    how many strings it holds and how many bytes lie before the anchor.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = (text.as_py() or "").encode()
                for first, last, anchor, gram in text_runs(data, length):
                    ends = (last + length).tolist()
                    contexts = np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), ends, strict=True)], "u8").view("i8")
                    columns.append((gram, contexts, np.full(len(first), key), first, last - first + 1, anchor - first))
            if not columns:
                continue
            yield anchor_rows(*(np.concatenate(c) for c in zip(*columns, strict=True)))

    return docs.mapInArrow(find, ANCHORS)


def edge_contexts(texts: DataFrame, length: int) -> DataFrame:
    """Cut the bytes before (backwards) and after each anchor of ``edges`` from the texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                text, edges, key = batch.column("text")[row].as_py().encode(), batch.column("edges")[row].as_py(), batch.column("text_hash")[row].as_py()
                for e in edges:
                    anchor = e["first"] + e["before"]
                    rows.append({"gram": e["gram"], "text_hash": key, "anchor": anchor, "most": e["before"], "least": e["before"] - e["strings"] + 1,
                                 "behind": text[e["first"]:anchor][::-1], "ahead": text[anchor:e["first"] + e["strings"] - 1 + length], "crowded": e["crowded"]})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([(n, pa.int64()) for n in ("gram", "text_hash", "anchor", "most", "least")] + [(n, pa.binary()) for n in ("behind", "ahead")]
                       + [("crowded", pa.bool_())])
    return texts.mapInArrow(cut, "gram long, text_hash long, anchor long, most long, least long, behind binary, ahead binary, crowded boolean")


def parted_anchors(contexts: DataFrame, length: int, width: int) -> DataFrame:
    """Contexts cut into narrower ones, each with the strings that start in one range of ``width`` distances before the anchor.

    All strings of a range share the bytes from its nearest start to its nearest end, which take the place of those at the anchor.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for c in batch.to_pylist():
                data, anchor, most, least = c["behind"][::-1] + c["ahead"], c["anchor"], c["most"], c["least"]
                for near in range(least - least % width, most + 1, width):
                    far = min(near + width - 1, length - GRAM)
                    low, high = max(least, near), min(most, far)
                    rows.append((xxhash.xxh3_64_intdigest(data[most - near:most - far + length], near),
                                 xxhash.xxh3_64_intdigest(data[most - high:most - low + length]), c["text_hash"], anchor - high, high - low + 1, high))
            if rows:
                gram, context, *others = zip(*rows, strict=True)
                yield anchor_rows(*(np.array(h, "u8").view("i8") for h in (gram, context)), *(np.array(c, "i8") for c in others))

    return contexts.mapInArrow(part, ANCHORS)


def narrower_contexts(contexts: DataFrame, anchors: DataFrame, length: int) -> DataFrame:
    """The contexts of ``anchors``, cut from the wider ones that they were parted from."""
    parts = anchors.select("gram", "text_hash", (F.col("first") + F.col("before")).alias("anchor"), F.col("before").alias("high"),
                           (F.col("before") - F.col("strings") + 1).alias("low"), "crowded")
    return (contexts.drop("gram", "crowded").join(parts, ["text_hash", "anchor"]).where("least <= low and high <= most")
            .select("gram", "text_hash", "anchor", F.col("high").alias("most"), F.col("low").alias("least"), F.expr("substring(behind, 1, int(high))").alias("behind"),
                    F.expr(f"substring(ahead, 1, int({length} - low))").alias("ahead"), "crowded"))


def equal_strings(groups: list[list[dict]], length: int) -> Iterator[dict]:
    """Spans of strings that occur in several contexts of a group; a group's contexts share the bytes at their anchor.

    The string that starts d bytes before an anchor equals another one if the d bytes before and
    the other bytes after it do. Both orders put equal beginnings side by side, so cutting an
    order where neighbours share too little numbers the classes of equal beginnings.
    """
    contexts = [c for g in groups for c in g]
    orders = []
    for side, skip in (("behind", 0), ("ahead", GRAM)):
        order, shared = [], []
        for g in groups:
            numbers, prefixes = suffix_order([c[side] for c in g], skip)
            order += [n + len(order) for n in numbers]
            shared += [-1, *prefixes[1:]]
        orders.append((np.array(order), np.array(shared)))
    (behind, behind_shared), (ahead, ahead_shared) = orders
    least, most = (np.array([c[k] for c in contexts]) for k in ("least", "most"))
    repeated = np.zeros((len(contexts), length - GRAM + 3), bool)
    left, right = np.empty(len(contexts), np.int64), np.empty(len(contexts), np.int64)
    for d in range(length - GRAM + 1):
        there = np.flatnonzero((least <= d) & (d <= most))
        if not len(there):
            continue
        left[behind], right[ahead] = np.cumsum(behind_shared < d), np.cumsum(ahead_shared < length - d)
        both = left[there] * (len(contexts) + 1) + right[there]
        order = np.argsort(both)
        same = both[order][1:] == both[order][:-1]
        repeated[there[order[np.append(same, False) | np.append(False, same)]], d + 1] = True
    changes = repeated[:, 1:] != repeated[:, :-1]
    rows, at = np.nonzero(changes)
    for row, a, b in zip(rows[::2].tolist(), at[::2].tolist(), at[1::2].tolist(), strict=True):  # d from a to b - 1
        anchor = contexts[row]["anchor"]
        yield {"text_hash": contexts[row]["text_hash"], "start": anchor - b + 1, "end": anchor - a + length}


def edge_spans(contexts: DataFrame, length: int, together: int = 20_000) -> DataFrame:
    """Repeated spans at the edges of passages, from contexts grouped by the bytes at their anchor."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("text_hash", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
        groups, waiting = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if groups and groups[-1][0]["gram"] == row["gram"]:
                    groups[-1].append(row)
                else:
                    if waiting >= together:
                        yield pa.RecordBatch.from_pylist(list(equal_strings(groups, length)), schema=schema)
                        groups, waiting = [], 0
                    groups.append([row])
                waiting += 1
        if groups:
            yield pa.RecordBatch.from_pylist(list(equal_strings(groups, length)), schema=schema)

    return contexts.repartition("gram").sortWithinPartitions("gram").mapInArrow(compare, "text_hash long, start long, end long")


def compared_anchors(anchors: DataFrame, crowd: int) -> DataFrame:
    """Anchors whose context is repeated (``copies`` above 1) or differs from others with the same bytes at the anchor (``edge``).

    One of each context has ``place`` 1. ``crowded`` says whether more than ``crowd`` rows share the bytes at the anchor.
    """
    gram = Window.partitionBy("gram")
    context = Window.partitionBy("gram", "context")
    return (anchors
            .withColumn("place", F.row_number().over(context.orderBy(F.desc("copies"))))
            .withColumn("copies", F.sum("copies").over(context))
            .withColumns({"edge": F.min("context").over(gram) != F.max("context").over(gram),
                          "crowded": F.count("*").over(gram) > crowd})
            .where("copies > 1 or edge"))


def repeated_spans(texts: DataFrame, length: int, crowd: int) -> DataFrame:
    """(text_hash, start, end) of spans that repeated strings cover; spans of a text may overlap."""
    marked = saved(compared_anchors(text_anchors(texts, length), crowd), "anchors")
    edges = marked.where("edge and place = 1").groupBy("text_hash").agg(F.collect_list(F.struct("gram", "first", "strings", "before", "crowded")).alias("edges"))
    # All that follows needs only the contexts, so the texts move once.
    contexts = saved(edge_contexts(texts.dropDuplicates(["text_hash"]).join(edges, "text_hash"), length), "contexts")
    compared = contexts.where("not crowded")
    for width in PARTS:
        crowded = contexts.where("crowded")
        if crowded.isEmpty():
            break
        steps = saved(compared_anchors(parted_anchors(crowded, length, width), crowd), "parted-anchors")
        marked = marked.unionByName(steps)
        contexts = saved(narrower_contexts(crowded, steps.where("edge and place = 1"), length), "contexts")
        compared = compared.unionByName(contexts.where("not crowded"))
    whole = marked.where("copies > 1").select("text_hash", F.col("first").alias("start"), (F.col("first") + F.col("strings") - 1 + length).alias("end"))
    return whole.unionByName(edge_spans(compared.drop("crowded"), length))


LEFT = StructType([StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")] + [StructField("kept", BinaryType())])


@pandas_udf(LEFT)
def cut_out(texts: pd.Series, starts: pd.Series, ends: pd.Series, whole: pd.Series) -> pd.DataFrame:
    """What is left of each text without the spans given, which come in order and may overlap.

    If ``whole`` is set, characters that a span cuts into go too.
    """
    rows = []
    for text, spans, characters in zip(texts, zip(starts, ends, strict=True), whole, strict=True):
        data, kept, runs, end = (text or "").encode(), [], 0, 0
        for start, stop in zip(*spans, strict=True) if spans[0] is not None else ():
            if start > end or not runs:
                kept.append(data[end:start])
                runs += 1
            end = max(end, stop)
        kept.append(data[end:])
        left = b"".join(k.decode(errors="ignore").encode() for k in kept) if characters else b"".join(kept)
        rows.append((len(data), len(data) - len(left), runs, left))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False, crowd: int = CROWD) -> DataFrame:
    """Each row as ``doc`` and what is left of its text as ``left``: n_bytes, n_removed, n_spans (maximal removed runs), kept (bytes).

    Every occurrence goes, the first included, and strings are judged on the texts as they come.
    Matches never cross documents. Null texts count as empty. Texts under ``length`` bytes stay
    whole. Texts are told apart by a 64-bit hash, so copies share one answer.
    With ``whole_characters``, characters of which only some bytes are repeated go too.
    Anchors with more than ``crowd`` contexts are parted, which changes who does the work but not the result.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("text").alias("text_hash"))
    spans = (repeated_spans(keyed.select("text_hash", F.col("doc.text").alias("text")).where("text is not null"), length, crowd)
             .groupBy("text_hash").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")))
    return keyed.join(spans, "text_hash", "left").select("doc", cut_out("doc.text", "spans.start", "spans.end", F.lit(whole_characters)).alias("left"))


def deduplicated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages taken out of their texts; ``n_chars`` follows, other columns stay.

    Characters of which only some bytes are left go too. Null texts stay null.
    """
    text = F.when(F.col("doc.text").isNotNull(), F.when(F.col("left.n_removed") > 0, F.col("left.kept").cast("string")).otherwise(F.col("doc.text")))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return without_repeats(docs, length, whole_characters=True).select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated, and the checksum of what is left."""
    left = without_repeats(documents(spark, tables_dir))
    return left.select("doc.doc_id", "left.n_bytes", "left.n_removed", "left.n_spans", F.sha2("left.kept", 256).alias("kept_sha256"))
