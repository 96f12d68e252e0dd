"""Find documents that hold benchmark items, in the same words or nearly so.

Windows as long as an item are laid over a document wherever the two share a shingle; an item
can't be similar to any other window. Each window's SimHash fingerprint is compared with those of the items it
shares a shingle with, by blocks of bits: fingerprints within the distance agree in at least one
block. The similarity of their weighted shingles then decides. Items too short for a shingle are
found where a line holds exactly their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.common import documents, saved, words_of
from creaseline.sources.tables import read_table

#: Words of a shingle, least similarity, and the distance within which nearly all pairs that similar lie.
SHINGLE, SIMILARITY, DISTANCE = 5, 0.8, 24
#: Most shingles of benchmark items to send to all tasks; 16 bytes each.
SENT_TO_ALL = 1_000_000
WINDOW = ["doc_id", "text_hash", "start", "n_words"]


def shingles(words: str) -> Column:
    """Hashes of all runs of SHINGLE words in an array column; none if it is shorter."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))))
    return F.when(F.size(words) >= SHINGLE, runs).otherwise(F.array().cast("array<bigint>"))


def fingerprinted(sets: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of each key's shingles (column ``shingle``, repeats included): a bit is set if most of them have it."""
    ones = [F.sum(F.shiftrightunsigned("shingle", i).bitwiseAND(F.lit(1))).alias(f"bit{i}") for i in range(64)]
    counts = sets.groupBy(*keys).agg(F.count("*").alias("n"), *ones)
    value = F.lit(0).cast("long")
    for i in range(64):
        value = value.bitwiseOR(F.when(2 * F.col(f"bit{i}") > F.col("n"), F.lit((1 << i) - (1 << 64 if i == 63 else 0))).otherwise(F.lit(0)))
    return counts.select(*keys, value.alias("fingerprint"))


def with_blocks(fingerprints: DataFrame, distance: int) -> DataFrame:
    """A row for each of distance + 1 blocks of ``fingerprint``; any two within the distance share one of them."""
    cuts = [64 * i // (distance + 1) for i in range(distance + 2)]
    parts = [F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
             for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    return fingerprints.withColumn("part", F.explode(F.array(*parts))).select("*", "part.*").drop("part")


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, item, words): ``item`` is a hash of the words, since ids can be missing."""
    words = benchmark.select("item_id", words_of(F.lower("text")).alias("words")).distinct()
    return words.select("item_id", F.xxhash64("words").alias("item"), "words")


def benchmark_shingles(benchmark: DataFrame) -> DataFrame:
    """(item, n_words, place, shingle) of all items."""
    words = benchmark_items(benchmark).select("item", "words").distinct()
    return words.select("item", F.size("words").alias("n_words"), F.posexplode(shingles("words")).alias("place", "shingle"))


def aligned_windows(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Windows (start, n_words) of each text in which an ``item`` would give a shared shingle the same place."""
    known = items.select("shingle").distinct()
    known = F.broadcast(known) if known.count() <= SENT_TO_ALL else known
    found = (texts.select("doc_id", "text_hash", words_of(F.lower("text")).alias("words"))
             .select("doc_id", "text_hash", F.size("words").alias("doc_words"), F.posexplode(shingles("words")).alias("at", "shingle"))
             .join(known, "shingle"))
    start = F.greatest(F.least(F.col("at") - F.col("place"), F.col("doc_words") - F.col("n_words")), F.lit(0))
    return found.join(items, "shingle").select("doc_id", "text_hash", start.alias("start"), "n_words", "item").distinct()


def exact_lines(texts: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, text_hash, item) for items under SHINGLE words, where a line of the text has these words and no others."""
    short = items.where(F.size("words").between(1, SHINGLE - 1)).select("item").distinct()
    lines = F.filter(F.transform(F.split(F.lower("text"), "\n"), words_of), lambda words: F.size(words).between(1, SHINGLE - 1))
    return (texts.select("doc_id", "text_hash", F.explode(F.array_distinct(F.transform(lines, lambda words: F.xxhash64(words)))).alias("item"))
            .join(short, "item").distinct())


def window_shingles(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """A row for each shingle of each window."""
    places = windows.groupBy("text_hash", F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("start", "n_words")).alias("windows"))
    return (texts.join(places, "text_hash").where(F.col("doc_id").eqNullSafe(F.col("id"))).dropDuplicates(["text_hash", "doc_id"])
            .select("doc_id", "text_hash", words_of(F.lower("text")).alias("words"), F.explode("windows").alias("window"))
            .select("doc_id", "text_hash", "window.*", F.slice("words", F.col("window.start") + 1, F.col("window.n_words")).alias("words"))
            .select(*WINDOW, F.explode(shingles("words")).alias("shingle")))


def near_pairs(pairs: DataFrame, shown: DataFrame, items: DataFrame, distance: int) -> DataFrame:
    """Those pairs of window and item whose fingerprints lie within the distance.

    Only pairs that share a shingle are looked up, so their number bounds the comparisons.
    """
    windows = fingerprinted(shown, ["window", *WINDOW]).join(pairs, "window")
    there = with_blocks(fingerprinted(items, ["item"]), distance).withColumnRenamed("fingerprint", "other")
    return (with_blocks(windows, distance).join(there, ["item", "block", "bits"])
            .withColumn("distance", F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))).where(F.col("distance") <= distance)
            .select("window", *WINDOW, "item", "distance").distinct())


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, text_hash, item_id, start, similarity, distance) of each item found in a document, at its best place.

    Words are compared in lower case. ``start`` counts words from 0 and ``distance`` is that of the
    fingerprints. Similarity is the weight of the shingles that window and item share over the
    weight of all their shingles; a shingle weighs as often as it occurs. Items under five words match
    lines of exactly these words, with a null ``start``. Null texts and items without words match nothing. Repeated rows count once.
    """
    items = saved(benchmark_shingles(benchmark), "benchmark-shingles")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).where("text is not null")
    pairs = saved(aligned_windows(texts, items), "windows")
    window_key = F.xxhash64(*WINDOW).alias("window")
    shown = saved(window_shingles(texts, pairs.drop("item").distinct()), "window-shingles").select("*", window_key)
    near = near_pairs(pairs.select("item", window_key), shown, items, distance)
    in_window = shown.groupBy("window", "shingle").agg(F.count("*").alias("here"))
    in_item = items.groupBy("item", "shingle").agg(F.count("*").alias("there"))
    shared = (near.select("window", "item").join(in_window, "window").join(in_item, ["item", "shingle"])
              .groupBy("window", "item").agg(F.sum(F.least("here", "there")).alias("shared")))
    sizes = shown.groupBy("window").agg(F.count("*").alias("size"))
    score = F.col("shared") / (F.col("size") + F.col("n_words") - SHINGLE + 1 - F.col("shared"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "distance")).alias("best")
    similar = (near.join(shared, ["window", "item"]).join(sizes, "window").withColumn("similarity", score).where(F.col("similarity") >= similarity)
               .groupBy("doc_id", "text_hash", "item").agg(best)
               .select("doc_id", "text_hash", "item", (-F.col("best.back")).alias("start"), "best.similarity", "best.distance"))
    named = benchmark_items(benchmark)
    if not named.where(F.size("words").between(1, SHINGLE - 1)).isEmpty():
        whole = exact_lines(texts, named)
        similar = similar.unionByName(whole.withColumns({"start": F.lit(None).cast("int"), "similarity": F.lit(1.0), "distance": F.lit(0)}))
    return similar.join(named.drop("words"), "item").select("doc_id", "text_hash", "item_id", "start", "similarity", "distance")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = benchmark_matches(docs, benchmark).select(F.col("doc_id").alias("id"), "text_hash").distinct()
    return docs.join(leaks, (F.xxhash64(docs["text"]) == leaks["text_hash"]) & docs["doc_id"].eqNullSafe(leaks["id"]), "left_anti")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the whole documents table."""
    return benchmark_matches(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark")).drop("text_hash")
