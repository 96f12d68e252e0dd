"""What the document operators share: reading inputs, saved steps and slices of texts."""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.session import fresh_folder
from creaseline.sources.tables import read_table

#: White space that parts words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def ships_with_tasks(module: str) -> None:
    """Send a module's code along with its tasks, so that workers need no installed package."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


ships_with_tasks(__name__)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def narrowed(docs: DataFrame) -> DataFrame:
    """Only the columns the operators work on, so that others can't clash with theirs."""
    return docs.select("doc_id", "text")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a step to the shared work folder and go on from there.

    Later steps then read what was written instead of computing it again, also after
    executors are lost. The folder can be emptied once the job's result is stored.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def a_few(docs: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows and never more, a choice by hash that is spread over the whole table.

    The filter leaves few rows in each task, so what reaches the driver doesn't grow with the table.
    """
    share = min(size / max(docs.count(), 1), 1.0)
    return docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(size)


def words_of(text: Column) -> Column:
    """The words of a text as an array; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")


def in_slices(texts: list, size: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Bounds of slices with about ``size`` characters, so that working memory stays small."""
    first = total = 0
    for i, text in enumerate(texts):
        total += len(text or "") + 100
        if total >= size:
            yield first, i + 1
            first, total = i + 1, 0
    if first < len(texts):
        yield first, len(texts)
