"""Find rows that lie close to an anchor without belonging to it, for contrastive training.

For each anchor and each of its nearest rows of the same label, the closest rows of other labels
are sought whose similarity stays within a share of that positive's. All anchors are compared
with all rows, block against block. Within a block, vectors are read column by column, the
anchor's largest components first. What the unread columns can still add is bounded by their
least and greatest values, and rows leave the search as soon as these bounds rule them out.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.llm.common import saved, ships_with_tasks

#: Rows and anchors that meet in one task, and columns read between two looks at the bounds.
BLOCK, ANCHORS, COLUMNS = 4096, 16_384, 8
Bounds = Callable[[np.ndarray, np.ndarray], np.ndarray]

ships_with_tasks(__name__)


class Block:
    """Vectors by column. Where rows share an id, the first by label and vector stands for them."""

    def __init__(self, rows: pa.Table) -> None:
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        vectors = np.asarray(rows["vector"].combine_chunks().flatten(), "i8").reshape(len(ids), -1)
        table = np.unique(np.column_stack([ids, labels, vectors]).astype("i8"), axis=0)
        table = table[np.unique(table[:, 0], return_index=True)[1]]
        self.ids, self.labels = table[:, 0], table[:, 1]
        self.columns = np.ascontiguousarray(table[:, 2:].T, "f8")  # whole numbers, which floats add exactly below 2 ** 53
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, wanted: Bounds) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of the rows that ``wanted`` keeps, given the least and most that each can reach."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        if np.abs(ends).max(axis=0, initial=0).sum() >= 2**53:
            raise ValueError("components are too large for exact scores")
        least, most = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(rows))
        for at in range(0, len(order), COLUMNS):
            columns = order[at:at + COLUMNS]
            scores += anchor[columns] @ self.columns[columns].take(rows, axis=1)
            end = min(at + COLUMNS, len(order))
            keep = wanted(scores + least[end], scores + most[end])
            rows, scores = rows[keep], scores[keep]
        return rows, scores.astype("i8")

    def first(self, rows: np.ndarray, scores: np.ndarray, count: int) -> list[tuple[int, int]]:
        """(id, score) of the highest scores, ties by id."""
        order = np.lexsort((self.ids[rows], -scores))[:count]
        return list(zip(self.ids[rows[order]].tolist(), scores[order].tolist(), strict=True))


def highest(count: int) -> Bounds:
    """Keep what can still be among the ``count`` highest scores."""
    return lambda least, most: most >= np.partition(least, -count)[-count] if len(least) > count else np.full(len(least), True)


def within(ranges: list[tuple[int, int]], count: int) -> Bounds:
    """Keep what can still be among the ``count`` highest scores within one of the ranges."""
    def wanted(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        keep = np.full(len(least), False)
        for low, high in ranges:
            inside = least[(least >= low) & (most <= high)]
            bar = np.partition(inside, -count)[-count] if len(inside) > count else low
            keep |= (most >= bar) & (least <= high)
        return keep
    return wanted


def nearest_alike(rows: pa.Table, anchors: pa.Table, count: int) -> pa.Table:
    """The nearest rows of each anchor's own label in one block."""
    found, block = [], Block(rows) if len(rows) and len(anchors) else None
    for anchor in anchors.to_pylist() if block else []:
        alike = np.flatnonzero((block.labels == anchor["label"]) & (block.ids != anchor["id"]))
        found += [(anchor["id"], *x) for x in block.first(*block.scan(np.array(anchor["vector"], "f8"), alike, highest(count)), count)]
    return as_table(found, ["anchor_id", "positive_id", "positive_score"])


def nearest_others(rows: pa.Table, anchors: pa.Table, count: int, share: tuple[int, int]) -> pa.Table:
    """The nearest rows of other labels in one block, within the range that each positive sets."""
    found, block = [], Block(rows) if len(rows) and len(anchors) else None
    for anchor in anchors.to_pylist() if block else []:
        limits = {p["positive_id"]: (-(-share[0] * p["positive_score"] // 100), share[1] * p["positive_score"] // 100) for p in anchor["positives"]}
        ranges = sorted({x for x in limits.values() if x[0] <= x[1]})
        others, scores = block.scan(np.array(anchor["vector"], "f8"), np.flatnonzero(block.labels != anchor["label"]), within(ranges, count))
        best = {}
        for low, high in ranges:
            inside = (scores >= low) & (scores <= high)
            best[low, high] = block.first(others[inside], scores[inside], count)
        found += [(anchor["id"], p["positive_id"], p["positive_score"], *x)
                  for p in anchor["positives"] for x in best.get(limits[p["positive_id"]], [])]
    return as_table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def as_table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)


def compared(rows: DataFrame, anchors: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], columns: list[str]) -> DataFrame:
    """Apply ``find`` to every block of rows with every group of anchors; only vectors of one length meet."""
    blocks, groups = (max(-(-x.count() // size), 1) for x, size in ((rows, BLOCK), (anchors, ANCHORS)))
    keys = ["size", "block", "group"]
    deal = lambda x, name, n: x.withColumn("size", F.size("vector")).withColumn(name, F.pmod(F.xxhash64("id"), F.lit(n)))
    everywhere = lambda x, name, n: x.withColumn(name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))
    left = everywhere(deal(rows, "block", blocks), "group", groups).groupBy(*keys)
    right = everywhere(deal(anchors, "group", groups), "block", blocks).groupBy(*keys)
    return left.cogroup(right).applyInArrow(lambda a, b: find(a, b), ", ".join(f"{c} long" for c in columns))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   share: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and positive.

    ``vectors`` has vec_id, embedding and label. Scores are inner products of the components,
    multiplied by ``scale`` and rounded down; higher scores come first, then smaller ids. A negative's
    score lies between the two percentages in ``share`` of the positive's. Rows with a null id,
    label or vector, or with a component that is null or not finite, take no part. Of rows that share
    an id one takes part, and repeated rows count once. Vectors of different lengths aren't compared.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = saved(rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                             scaled.alias("vector"), is_anchor.alias("is_anchor")), "scaled-vectors")
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    anchors = saved(anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "anchors")

    names = ["anchor_id", "positive_id", "positive_score"]
    alike = compared(rows, anchors, lambda a, b: nearest_alike(a, b, positives), names)
    first = ranked(alike, ["anchor_id"], "positive", positives)
    chosen = first.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = saved(anchors.join(chosen, "id"), "anchors-with-positives")
    others = compared(rows, asked, lambda a, b: nearest_others(a, b, negatives, share), [*names, "negative_id", "negative_score"])
    return (ranked(others, ["anchor_id", "positive_id"], "negative", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def ranked(found: DataFrame, keys: list[str], kind: str, count: int) -> DataFrame:
    """The ``count`` best finds of all blocks, numbered from 1."""
    best = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
