"""Pack documents into training sequences of fixed length with little padding.

Documents longer than a sequence are first cut into full windows. What remains is packed by
best-fit decreasing: longest piece first, each into the open window that it fills best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.common import documents, in_slices, narrowed, saved, ships_with_tasks
from creaseline.llm.tokens import end_marked, tokenizer_path, word_encoder

TOKENIZER, END_ID, SEQUENCE = "word_bpe_49k.json", 2, 4096
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"

ships_with_tasks(__name__)


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree over all capacities.

    Each leaf counts the windows with that much room and each inner node sums its two
    children, so the tightest window that still takes a piece is found in log(size) steps.
    """

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.ids: dict[int, list[int]] = {}

    def add(self, room: int, window: int) -> None:
        self.ids.setdefault(room, []).append(window)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, window) for the least room of at least ``length``."""
        node = length + self.leaves
        while not self.tree[node]:
            while node & 1:  # a right child: all larger capacities lie beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.ids[room].pop()

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += by
            node >>= 1


def best_fit(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """(window, offset) of each piece; ``lengths`` must fall and not exceed ``size``."""
    windows, placed, opened = OpenWindows(size), [], 0
    for length in lengths:
        room, window = windows.take(length) or (size, opened)
        opened += window == opened
        placed.append((window, size - room))
        if room > length:
            windows.add(room - length, window)
    return placed


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Encode each document and cut it into full windows and a rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows = []
            for a, b in in_slices(texts):
                for key, ids in zip(keys[a:b], encoder.encode(texts[a:b]), strict=True):
                    ids = end_marked(ids, end_id)
                    n = len(ids) // 4
                    rows += [(key, s, min(size, n - s), zlib.crc32(ids[4 * s:4 * (s + size)]), n) for s in range(0, n, size)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 5,
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return narrowed(docs).mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID,
                   size: int = SEQUENCE, group_pieces: int = 100_000) -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence.

    Pieces are dealt at random into groups of about ``group_pieces`` and each group is packed
    alone, so no task sees more however large the table is. A null text counts as empty: one
    piece with the end id only. Rows with equal or null ids are packed as documents of their own.
    """
    pieces = saved(token_pieces(docs, tokenizer or tokenizer_path(TOKENIZER), end_id, size), "token-pieces")
    groups = -(-pieces.count() // group_pieces) or 1

    def pack(group: pa.Table) -> pa.Table:
        # Arrow, since pandas turns ids into floats beside a null one.
        group = group.sort_by([("length", "descending"), *((c, "ascending") for c in ("doc_id", "start", "ids_crc32"))])
        placed, first = best_fit(group["length"].to_pylist(), size), group["dealt"][0].as_py() << 32
        return (group.drop_columns("dealt").append_column("sequence_id", pa.array([first + w for w, _ in placed], pa.int64()))
                .append_column("offset", pa.array([o for _, o in placed], pa.int64())))

    dealt = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("dealt", dealt).groupBy("dealt").applyInArrow(pack, PIECES + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole documents table."""
    return pack_documents(documents(spark, tables_dir))
