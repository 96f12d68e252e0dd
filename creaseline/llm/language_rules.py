"""Keep documents whose characters and common words are distributed as is usual in their language.

Each document's shares of character classes and of its language's most common words are compared
with the language's median by Jensen-Shannon distance. One large source can't move a median far.
Short documents are judged on characters only, since a few words say little about frequencies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creaseline.llm.common import documents, saved, words_of

#: The ten most common words of some languages; those of others are taken from the documents.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "for", "it"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "est"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del"],
}
#: ``caseless`` are letters of scripts without case, such as Arabic, with their vowel signs.
CHARACTERS = ["lower", "upper", "caseless", "digits", "blanks", "points", "others"]
WORDS = [f"word{i}" for i in range(10)] + ["rest"]
MIN_WORDS, MIN_COUNTED = 50, 100
#: Largest distances, and what each gains divided by the number of words: few words vary more.
MAX_CHARACTERS, MAX_WORDS = (0.16, 3.0), (0.17, 15.0)


def total(columns: list[Column]) -> Column:
    return reduce(Column.__add__, columns)


def common_words(docs: DataFrame) -> DataFrame:
    """(language, usual): the ten words of each language that most documents hold, the listed ones where there is a list."""
    lists = F.create_map(*(F.lit(x) for pair in COMMON_WORDS.items() for x in pair))
    listed = docs.sparkSession.range(1).select(F.explode(lists).alias("language", "usual"))
    others = ~F.col("lang").isin(*COMMON_WORDS)  # null for null: unknown languages have no words of their own
    if docs.select("lang").where(others).isEmpty():
        return listed
    counts = (docs.where(others).select(F.col("lang").alias("language"), F.explode(F.array_distinct(words_of(F.lower("text")))).alias("word"))
              .groupBy("language", "word").agg(F.count("*").alias("n")))
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "word"))
    first = counts.withColumn("place", place).where(F.col("place") <= 10)
    return listed.unionByName(saved(first.groupBy("language").agg(F.sort_array(F.collect_list("word")).alias("usual")), "common-words"))


def measured(docs: DataFrame) -> DataFrame:
    """Counts of each document that all rules need, in one pass over the texts."""
    text = F.coalesce("text", F.lit(""))
    # One row for each language.
    docs = docs.join(F.broadcast(common_words(docs)), F.col("lang") == F.col("language"), "left").select(
        "doc_id", F.col("lang").alias("language"), "usual", text.alias("text"), words_of(F.col("text")).alias("words"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(3))))
    docs = docs.select(
        "*", F.size("words").cast("long").alias("n_words"), lines.alias("lines"), F.regexp_replace("text", r"\p{Ll}++", "").alias("marks"),
        F.when(F.size("words") >= 3, windows).otherwise(F.array().cast("array<bigint>")).alias("windows"),
        F.concat(F.lit(" "), F.array_join(F.filter(F.transform("words", F.lower), lambda w: F.array_contains("usual", w)), "  "), F.lit(" ")).alias("common"))
    # Windows in order of their hash, and within a hash of their place; none if all differ.
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                    F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    docs = docs.withColumn("placed", F.coalesce(placed, F.array().cast("array<struct<hash:bigint,at:int>>")))
    same = lambda x, i: F.coalesce(F.get("placed", i)["hash"] == x["hash"], F.lit(False))
    found = F.filter("placed", lambda x, i: same(x, i - 1) | same(x, i + 1))
    docs = docs.withColumn("found", F.array_sort(F.transform(found, lambda x: x["at"])))
    # A repeated window adds three words, or as many as lie before the next one.
    added = F.transform("found", lambda at, i: F.least(F.coalesce(F.get("found", i + 1) - at, F.lit(3)), F.lit(3)))
    kept = lambda pattern: F.length(F.regexp_replace("marks", pattern, "")).cast("long")
    length, marks = F.length("text").cast("long"), F.length("marks").cast("long")
    classes = [length - marks, marks - kept(r"\p{Lu}"), marks - kept(r"[\p{Lo}\p{M}]"), marks - kept(r"\p{Nd}"), marks - kept(r"[\x20\x09-\x0D]"), marks - kept(r"[.,;:!?'\"()-]")]
    docs = docs.select(
        "doc_id", "language", "n_words", F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        (marks - kept(r"[#*$%&|<>]")).alias("n_symbols"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(added, F.lit(0).cast("long"), lambda n, k: n + k).alias("n_repeat_words"), length.alias("n_chars"),
        *(c.alias(name) for c, name in zip(classes, CHARACTERS, strict=False)), *(counted(i).alias(WORDS[i]) for i in range(10)))
    return docs.withColumn("others", F.col("n_chars") - total([F.col(c) for c in CHARACTERS[:-1]])).withColumn("rest", F.col("n_words") - total([F.col(c) for c in WORDS[:-1]]))


def counted(i: int) -> Column:
    """How often column ``common`` holds the language's common word number ``i``."""
    word = F.concat(F.lit(" "), F.get("usual", F.lit(i)), F.lit(" "))
    found = (F.octet_length("common") - F.octet_length(F.replace("common", word, F.lit("")))) / F.octet_length(word)
    return F.coalesce(found.cast("long"), F.lit(0).cast("long"))


def divergence(names: list[str]) -> Column:
    """Jensen-Shannon distance (0 to 1) between a document's shares of ``names`` and the reference's."""
    size = total([F.col(n) for n in names])
    terms = []
    for name in names:
        p, q = F.try_divide(F.col(name).cast("double"), size), F.col(f"usual_{name}")
        terms += [F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q)]
    return F.when(F.col(f"usual_{names[0]}").isNotNull(), F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0))))


def compared(counts: DataFrame) -> DataFrame:
    """Both distances of each document from the medians of its group's documents that don't fail; null if all fail."""
    # Rounded shares have few different values, so that exact medians need little memory.
    share = lambda name, names: F.round(F.col(name) / total([F.col(n) for n in names]), 4)
    both = [(name, names) for names in (CHARACTERS, WORDS) for name in names]
    medians = counts.where(~F.col("base_failed")).groupBy("group").agg(*(F.percentile(share(*b), 0.5).alias(b[0]) for b in both))
    usual = medians.select("group", *(F.try_divide(F.col(name), total([F.col(n) for n in names])).alias(f"usual_{name}") for name, names in both))
    # One row for each language and two for documents without one.
    return counts.join(F.broadcast(usual), "group", "left").select(
        counts["*"], divergence(CHARACTERS).alias("character_distance"), divergence(WORDS).alias("word_distance"))


def judged(docs: DataFrame) -> DataFrame:
    """Every document with its counts, both distances and whether it is kept.

    A document fails at once with under 50 words, or if over half its words lie in repeated
    three-word windows. Null texts count as empty. Each value of ``lang`` has its own reference.
    Documents without one are judged on characters only, those in scripts with and without case
    apart. A document without a reference to compare with is not kept.
    """
    script = F.when(F.col("caseless") > F.col("lower") + F.col("upper"), "caseless").otherwise("cased")
    counts = (saved(measured(docs), "text-counts")
              .withColumn("group", F.to_json(F.struct("language", F.when(F.col("language").isNull(), script).alias("script"))))
              .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))
    limit = lambda least, more: least + F.try_divide(F.lit(more), "n_words")
    usual = (F.col("character_distance") <= limit(*MAX_CHARACTERS)) & (
        F.col("language").isNull() | (F.col("n_words") < MIN_COUNTED) | (F.col("word_distance") <= limit(*MAX_WORDS)))
    return compared(counts).withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False)))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the whole documents table."""
    return judged(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance")
