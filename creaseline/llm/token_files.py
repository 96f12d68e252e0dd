"""Token ids of a corpus as compressed binary files with access to single documents.

A shard holds consecutive documents in id order. Each document's ids are one zstandard frame,
compressed with a dictionary that all shards share, so short documents stay small and can be
read alone. Layout of a shard:

    frames | document ids | null flags | frame ends | token counts | footer

The footer names the dictionary by its SHA-256 and says how many documents the shard holds.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.common import a_few, documents, in_slices, narrowed, ships_with_tasks
from creaseline.llm.tokens import end_marked, tokenizer_path, word_encoder
from creaseline.session import fresh_folder

TOKENIZER, END_ID = "byte_bpe_50k.json", 2
MAGIC, FOOTER = b"TOKIDS01", "<8s32sQQ"  # magic, dictionary, documents, end of the frames

ships_with_tasks(__name__)


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it, for a local path or any URI that Arrow can open."""
    return fs.FileSystem.from_uri(path)


def train_dictionary(docs: DataFrame, tokenizer: str, sample: int = 2000, size: int = 65_536) -> bytes:
    """Train the shared dictionary on the id arrays of at most ``sample`` documents.

    It takes texts under 20,000 characters, whose gain from a dictionary is largest, which bounds
    what reaches the driver. The dictionary changes file sizes only, never what is read back.
    """
    some = a_few(docs.where("length(text) < 20000"), sample)
    arrays = [np.frombuffer(x, "<u4").astype("<u2").tobytes() for x in word_encoder(tokenizer).encode([r.text for r in some.collect()])]
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:  # too few documents to learn from
        return b""


class Shard:
    """Reads one shard; ``dictionary`` must be the one that it was written with."""

    def __init__(self, path: str, dictionary: bytes) -> None:
        system, name = opened(path)
        self.file = system.open_input_file(name)
        end = self.file.size()
        magic, key, self.count, self.frames_end = struct.unpack(
            FOOTER, self.file.read_at(struct.calcsize(FOOTER), end - struct.calcsize(FOOTER)))
        if magic != MAGIC or key != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} is not a token file of this dictionary")
        n = self.count
        index = self.file.read_at(25 * n, self.frames_end)
        self.doc_ids, self.ends = np.frombuffer(index, "<i8", n), np.frombuffer(index, "<u8", n, 9 * n)
        self.nulls, self.counts = np.frombuffer(index, "?", n, 8 * n), np.frombuffer(index, "<u8", n, 17 * n)
        self.unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def ids(self, i: int) -> np.ndarray:
        """Ids of the shard's document number ``i``, reading only its frame."""
        start = int(self.ends[i - 1]) if i else 0
        return np.frombuffer(self.unpack.decompress(self.file.read_at(int(self.ends[i]) - start, start)), "<u2")


def write_shard(path: str, rows: Iterator[tuple[int | None, bytes]], dictionary: bytes) -> tuple[int, int]:
    """Write documents (id, ids as 32-bit integers) in the order given; returns their number and that of their tokens."""
    pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    doc_ids, ends, counts, end = [], [], [], 0
    system, name = opened(path)
    with system.open_output_stream(name) as out:
        for doc_id, ids in rows:
            frame = pack.compress(np.frombuffer(ids, "<u4").astype("<u2").tobytes())
            out.write(frame)
            end += len(frame)
            doc_ids.append(doc_id)
            ends.append(end)
            counts.append(len(ids) // 4)
        out.write(np.array([d or 0 for d in doc_ids], "<i8").tobytes() + np.array([d is None for d in doc_ids], "?").tobytes())
        out.write(np.array(ends, "<u8").tobytes() + np.array(counts, "<u8").tobytes())
        out.write(struct.pack(FOOTER, MAGIC, hashlib.sha256(dictionary).digest(), len(ends), end))
    return len(ends), sum(counts)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> tuple[list[dict], bytes]:
    """Encode all documents into shards under ``folder``; returns the shards in order and the dictionary.

    Documents are ordered by id, nulls first, and equal ids by text; null texts have the end id
    only. The tokenizer's ids must fit 16 bits. A task that runs again writes a new file, and the
    list names the file of the run that counted. The list has one short entry per partition.
    """
    docs, tokenizer = narrowed(docs), tokenizer or tokenizer_path(TOKENIZER)
    system, name = opened(folder)
    system.create_dir(name)
    dictionary = train_dictionary(docs, tokenizer)
    with system.open_output_stream(f"{name}/{hashlib.sha256(dictionary).hexdigest()}.dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()

        def rows() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for a, b in in_slices(texts):
                    for key, ids in zip(keys[a:b], encoder.encode(texts[a:b]), strict=True):
                        yield key, end_marked(ids, end_id)

        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.tokens"
        n_docs, n_tokens = write_shard(path, rows(), dictionary)
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_docs": n_docs, "n_tokens": n_tokens}])

    shards = (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
              .mapInArrow(write, "part long, path string, n_docs long, n_tokens long"))
    return [r.asDict() for r in sorted(shards.collect()) if r.n_docs], dictionary


def read_token_files(spark: SparkSession, shards: list[dict], dictionary: bytes) -> DataFrame:
    """One row per document, read back from the files: its place in the corpus, length and checksum."""
    starts = np.cumsum([0] + [s["n_tokens"] for s in shards]).tolist()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, start = Shard(row["path"], dictionary), row["start"]
                for a in range(0, shard.count, 10_000):
                    b = min(a + 10_000, shard.count)
                    begins = start + np.cumsum(shard.counts[a:b]) - shard.counts[a:b]
                    sums = [zlib.crc32(shard.ids(i).astype("<u4").tobytes()) for i in range(a, b)]
                    start += int(shard.counts[a:b].sum())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard.doc_ids[a:b], pa.int64(), mask=shard.nulls[a:b]), pa.array(begins.astype("i8")),
                         pa.array(shard.counts[a:b].astype("i8")), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = spark.createDataFrame([(s["path"], a) for s, a in zip(shards, starts, strict=False)], "path string, start long")
    return (listed.repartition(max(len(shards), 1)).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole documents table as token files and read every document back from them."""
    shards, dictionary = write_token_files(documents(spark, tables_dir), fresh_folder(spark, "token-files"))
    return read_token_files(spark, shards, dictionary)
