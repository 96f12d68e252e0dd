"""Benchmark items in documents against a search of every window. All texts are made up for the tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from creaseline.llm.decontamination import aligned_windows, benchmark_matches, benchmark_shingles


def made_up_corpus():
    draw = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)]
    prose = lambda n: draw.choices(vocabulary, k=n)
    items = {i: prose(draw.randint(5, 60)) for i in range(12)} | {90: ["yes"], 91: ["w1", "w2", "w3"]}
    docs = {}
    for i in range(60):
        item = list(items[i % 12])
        for _ in range(i // 12):  # up to four words changed, lost or added
            at = draw.randrange(len(item))
            item[at:at + draw.randint(0, 1)] = draw.choice([[], ["new"], ["new", "words"]])
            item = item or ["gone"]
        docs[i] = " ".join([*prose(draw.randint(0, 80)), *item, *prose(draw.randint(0, 80))])
    docs |= {100: "so\n Yes \nand w1 w2 w3", 101: "yes and no\nw1  w2\tW3\n", 102: "", 103: None, 104: docs[3]}
    return docs, items


def shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def best_similarity(text, item):
    """Over every window of the item's length that starts where some shared shingle has its place."""
    words, wanted, best = text.lower().split(), shingles(item), 0
    size = len(item)
    for start in range(max(len(words) - size, 0) + 1):
        here = shingles(words[start:start + size])
        both = sum((here & wanted).values())
        best = max(best, both / (sum(here.values()) + sum(wanted.values()) - both) if both else 0)
    return best


def tables(spark):
    docs, items = made_up_corpus()
    return (docs, items, spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(3),
            spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id long, text string"))


def test_matches_equal_a_search_of_all_windows(spark):
    docs, items, texts, benchmark = tables(spark)
    expected = {(d, i): s for d, text in docs.items() if text for i, item in items.items() if len(item) > 4 and (s := best_similarity(text, item)) >= 0.8}
    expected |= {(100, 90): 1.0, (101, 91): 1.0}
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_matches(texts, benchmark).collect()}
    assert got.keys() == expected.keys() and len(got) > 20
    assert all(abs(got[k] - s) < 1e-9 for k, s in expected.items())


def test_only_windows_that_share_a_shingle_are_compared(spark):
    docs, items, texts, benchmark = tables(spark)
    shared = sum((shingles(text.lower().split()) & shingles(item)).total() for text in docs.values() if text for item in items.values())
    pairs = aligned_windows(texts.where("text is not null").withColumn("text_hash", F.xxhash64("text")), benchmark_shingles(benchmark))
    assert 0 < pairs.count() <= shared
