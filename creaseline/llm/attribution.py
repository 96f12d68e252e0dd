"""Count tokens by section of a document, from one encoding of the whole document.

Encoding sections one by one would give other tokens at their edges. Here the whole text is
encoded once and each token's character span is joined to the sections that it touches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creaseline.llm.common import documents, in_slices, narrowed, ships_with_tasks
from creaseline.llm.tokens import SpanEncoder, tokenizer_path, word_encoder

TOKENIZER = "byte_bpe_50k.json"
COUNTS = "doc_id long, section long, char_start long, char_end long, n_tokens long"

ships_with_tasks(__name__)


def line_starts(text: str) -> np.ndarray:
    """Starts of a text's lines. A line includes its line break, so lines cover the text."""
    starts, at = [0], text.find("\n")
    while 0 <= at < len(text) - 1:
        starts.append(at + 1)
        at = text.find("\n", at + 1)
    return np.array(starts)


def tokens_by_section(spans: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Tokens of each section; ``spans`` holds each token's first character and the one after its last.

    A token that crosses a boundary counts for the section that holds most of its characters,
    the earliest of them if several hold as many.
    """
    first, last = (np.searchsorted(starts, spans[:, i] - i, "right") - 1 for i in (0, 1))
    ends = np.append(starts[1:], length)
    for token in np.flatnonzero(last > first):
        touched = np.arange(first[token], last[token] + 1)
        held = np.minimum(ends[touched], spans[token, 1]) - np.maximum(starts[touched], spans[token, 0])
        first[token] = touched[np.argmax(held)]
    return np.bincount(np.maximum(first, 0), minlength=len(starts))


def section_token_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per document and line with its number of tokens; a document's rows sum to its tokens.

    Null and empty texts have one empty section without tokens. Special tokens are not added, and
    their strings in a text count as ordinary text. Repeated rows give repeated counts.
    """
    path = tokenizer or tokenizer_path(TOKENIZER)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path, SpanEncoder)
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in in_slices(texts, 200_000):
                columns = [[], [], [], [], []]
                for key, text in zip(keys[a:b], texts[a:b], strict=True):
                    starts = line_starts(text)
                    counts = tokens_by_section(encoder.spans(text), starts, len(text))
                    for column, values in zip(columns, ([key] * len(starts), range(len(starts)), starts.tolist(), [*starts[1:].tolist(), len(text)], counts.tolist()), strict=True):
                        column.extend(values)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "section", "char_start", "char_end", "n_tokens"])

    return narrowed(docs).mapInArrow(count, COUNTS)


def document_section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts by line over the whole documents table."""
    return section_token_counts(documents(spark, tables_dir))
