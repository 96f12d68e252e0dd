"""The hash tree against a plain one, for tables with odd rows. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from creaseline.llm.manifest import folded, manifest, row_hash

SCHEMA = "doc_id long, source string, text string, tree string, node int, level string"
COLUMNS = ["doc_id", "source", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def grow(nodes):
    """(digest, {row number: proof}) of the tree over nodes of the same kind."""
    while len(nodes) > 1:
        level = []
        for i in range(0, len(nodes), 3):
            run = nodes[i:i + 3]
            proofs = {}
            for j, (_, below) in enumerate(run):
                step = ("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1:]))
                proofs |= {k: [*proof, step] for k, proof in below.items()}
            level.append((sha(*(d for d, _ in run)), proofs))
        nodes = level
    return nodes[0]


def plain(rows):
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaf(rows[i])))
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [grow([(leaf(rows[i]), {i: []}) for i in order if rows[i][1] == s]) for s in sources]
    root, proofs = grow(trees)
    return sorted((str(rows[i][0]), leaf(rows[i]), trees[sources.index(rows[i][1])][0], root, str(proofs[i])) for i in range(len(rows)))


def made_up_rows(sizes):
    rows = [(i * 7 % 1009, source, f"text\n{i}é" * (i % 5), "x", 1, "y") for source, n in sizes.items() for i in range(n)]
    return [*rows, (None, next(iter(sizes)), None, None, None, None), rows[0]]


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "": 1, "b": 10, "é": 1, "z": 28}, {"one": 2300, "two": 5}])
def test_proofs(spark, sizes):
    rows = made_up_rows(sizes)
    got = manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), COLUMNS).collect()
    steps = lambda proof: str([(bytes(s.before).hex(), bytes(s.after).hex()) for s in proof])
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, steps(r.proof)) for r in got) == plain(rows)


def test_lone_row_and_empty_table(spark):
    one = spark.createDataFrame([(5, None, "long " * 100_000, None, None, None)], SCHEMA)
    row = manifest(one, COLUMNS).collect()[0]
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert manifest(one.limit(0), COLUMNS).isEmpty()


def test_changed_rows_are_found(spark):
    docs = spark.createDataFrame(made_up_rows({"a": 20, "b": 4}), SCHEMA)
    found = docs.withColumn("found", row_hash("doc_id", "source", F.when(F.col("doc_id") == 14, "other").otherwise(F.col("text"))))
    checked = manifest(found, COLUMNS, keep=("found",)).withColumn("same", folded(F.col("found"), F.col("proof")) == F.col("root"))
    assert {r.doc_id for r in checked.where("not same").collect()} == {14}
