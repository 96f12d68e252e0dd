"""A hash tree over a dataset, with a proof for every row.

Each source has a tree of its own over its rows, and one more tree joins the sources. A row's
proof lists the hashes that stand beside it on its way to the root. Whoever holds the row, the
proof and the root can check the row without reading anything else.

Trees grow level by level. Proofs come by pointer jumping: every node knows the siblings on its
way to some ancestor; joining it with that ancestor doubles the way, so that a tree of 30 levels
takes five joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.llm.common import saved, ships_with_tasks

FANOUT = 3
#: Levels that one task hashes at a time, from 3 ** 7 neighbours.
HEIGHT = 7
#: Tree of the sources; the trees below it are named by their source with a plus sign in front.
TOP = "sources"
STEP = "struct<before: binary, after: binary>"

ships_with_tasks(__name__)


def row_hash(*columns: Column | str) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and the value; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def as_text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's hash and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(as_text(step["before"]), node, as_text(step["after"])), 256))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all hashes in a proof, from the row's siblings up to the root's children."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(as_text(step["before"]), as_text(step["after"]))), ""), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, counted from 0 within each ``tree`` in the given order, and ``nodes``, the tree's number of rows.

    Rows are sorted across tasks and counted by task, so that a tree may hold any share of them.
    """
    dealt = saved(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("at", F.monotonically_increasing_id()).withColumn("slice", F.shiftright("at", 33)), "sorted-rows")
    counts = dealt.groupBy("tree", "slice").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("slice")) - F.col("n")
    starts = saved(counts.select("tree", "slice", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("nodes")), "slices")
    return dealt.join(starts, ["tree", "slice"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "slice", "shift")


def subtree(nodes: pa.Table, base: int) -> pa.Table:
    """Hash neighbouring nodes of one tree up to HEIGHT levels, or until they are all of the tree and one is left.

    ``nodes`` are FANOUT ** HEIGHT neighbours at most. Returns a link for each node below the last one, and that one.
    """
    nodes = nodes.sort_by("place")
    first, count = nodes["place"][0].as_py(), nodes["nodes"][0].as_py()
    digests, rows, level = nodes["digest"].to_pylist(), [], 0
    while level < HEIGHT and count > 1:
        hashed = []
        for i in range(0, len(digests), FANOUT):
            run = digests[i:i + FANOUT]
            rows += [(base + level, first + i + j, None, bytes.fromhex("".join(run[:j])), bytes.fromhex("".join(run[j + 1:]))) for j in range(len(run))]
            hashed.append(hashlib.sha256("".join(run).encode()).hexdigest())
        digests, first, count, level = hashed, first // FANOUT, -(-count // FANOUT), level + 1
    rows.append((base + level, first, digests[0], None, None))
    # Only the nodes that came in have a name and perhaps a row of their own.
    own = pa.array([i if i < len(nodes) else None for i in range(len(rows))], pa.int64())
    kinds = [pa.int32(), pa.int64(), pa.string(), pa.binary(), pa.binary()]
    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    tree = pa.repeat(nodes["tree"][0], len(rows))
    return pa.table([tree, pa.repeat(pa.scalar(count, pa.int64()), len(rows)), *columns, nodes["node"].take(own), nodes["row"].take(own)],
                    names=["tree", "nodes", "level", "place", "digest", "before", "after", "node", "row"])


def subtrees_from(base: int) -> Callable[[pa.Table], pa.Table]:
    return lambda nodes: subtree(nodes, base)


def grown(nodes: DataFrame, level: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Hash runs of three nodes until one is left in each tree.

    Takes and returns nodes (tree, place, nodes, digest, node, row), where ``node`` names a node
    for good and ``row`` is null but for leaves. Also returns the links from nodes to parents, and
    the level reached.
    """
    links, tops = [], [nodes.where("nodes = 1")]
    left = nodes.agg(F.max("nodes")).first()[0] or 0
    kinds = f"node {nodes.schema['node'].dataType.simpleString()}, row {nodes.schema['row'].dataType.simpleString()}"
    while left > 1:
        part = F.floor(F.col("place") / FANOUT**HEIGHT)
        grouped = nodes.where("nodes > 1").withColumn("part", part).groupBy("tree", "part")
        hashed = saved(grouped.applyInArrow(subtrees_from(level),
                                            f"tree string, nodes long, level int, place long, digest string, before binary, after binary, {kinds}")
                       .withColumn("node", F.coalesce("node", F.struct("tree", "level", "place"))), "subtrees")
        up = F.struct("tree", (F.col("level") + 1).alias("level"), F.floor(F.col("place") / FANOUT).alias("place"))
        links.append(hashed.where("digest is null").select("row", "node", up.alias("up"), F.array(F.struct("before", "after")).alias("proof")))
        nodes = hashed.where("digest is not null").select("tree", "place", "nodes", "digest", "node", "row")
        tops.append(nodes.where("nodes = 1"))
        for _ in range(HEIGHT):
            level, left = level + (left > 1), -(-left // FANOUT)
    return links, together(tops), level


def together(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def jumped(paths: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Lengthen each path by that of the ancestor it has reached."""
    further = ancestors.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("proof").alias("more"))
    proof = F.concat("proof", F.coalesce("more", F.array().cast(f"array<{STEP}>")))
    return paths.join(further, "up", "left").select("row", "node", F.col("next").alias("up"), proof.alias("proof"))


def manifest(docs: DataFrame, columns: list[str], key: str = "doc_id", source: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, leaf, subroot, root, proof) of each row, and the columns in ``keep``.

    A leaf is the hash of ``columns``. The leaves of a source are ordered by ``key``, nulls first, and equal
    keys by leaf; sources are ordered by name, null first. Every three neighbours are hashed into a
    node, level by level; the last run of a level may be shorter. Repeated rows are leaves of their own.
    An empty table has no root and gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col(source)), F.lit(""))
    row = F.struct(F.col(key).alias("key"), F.struct(*keep, F.lit(0).alias("_")).alias("kept"), row_hash(*columns).alias("leaf"), tree.alias("tree"))
    leaves = numbered(saved(docs.select(row.alias("row")), "row-hashes").select("row", "row.tree"), ["row.key", "row.leaf"])
    name = F.struct("tree", F.lit(0).alias("level"), "place").cast("struct<tree: string, level: int, place: bigint>")
    links, subroots, level = grown(leaves.select("tree", "place", "nodes", F.col("row.leaf").alias("digest"), name.alias("node"), "row"), 0)
    subroots = saved(subroots.select("tree", "digest", "node", "row"), "subroots")
    by_source = subroots.withColumnRenamed("tree", "source").withColumn("tree", F.lit(TOP))
    above, root, level = grown(numbered(by_source, ["source"]).drop("source"), level)
    root = saved(root, "root")

    links = [*links, *above]
    alone = root.where("row is not null").select("row", "node", F.lit(None).cast(root.schema["node"].dataType).alias("up"),
                                                 F.array().cast(f"array<{STEP}>").alias("proof"))
    paths, distance = together([*(x.where("row is not null") for x in links), alone]), 1
    ancestors = together([x.where("row is null") for x in links]) if links else None
    while distance < level:
        # Only nodes this high can be so far above a leaf, which leaves few of them after two rounds.
        ancestors = saved(ancestors.where(F.col("node.level") >= distance), "ancestors")
        paths, ancestors, distance = jumped(paths, ancestors), jumped(ancestors, ancestors), 2 * distance
    tops = subroots.select("tree", F.col("digest").alias("subroot"))
    digest = next((r.digest for r in root.select("digest").collect()), None)
    return (paths.select("row.*", "proof").join(tops, "tree").withColumn("root", F.lit(digest))
            .select(F.col("key").alias(key), "leaf", "subroot", "root", "proof", *[F.col(f"kept.{c}").alias(c) for c in keep]))
