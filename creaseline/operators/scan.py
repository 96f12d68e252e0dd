"""Ordered scans (positions, running totals, previous row) that stay parallel
when one group is huge.

A plain ``Window.partitionBy(group).orderBy(...)`` puts every row of a group
into one task, so a single hot match (the producer's fallback match can hold
a large share of the topic) would serialise the job. Here the rows are
range-partitioned on (group, order); each slice is scanned with a window
over (slice, group), and a small carry table (one row per slice and group)
supplies the counts, totals and last row of the earlier slices of the same
group. The carry join reuses the slice window's partitioning, so only the
carry table moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creaseline.session import work_root


def ordered_scan(df: DataFrame, group: list[str], order: list[Column | str],
                 sums: list[str] | None = None, previous: list[str] | None = None,
                 position: str = "position", slices: int | None = None,
                 maxes: list[str] | None = None, materialize: bool = False) -> DataFrame:
    """Add ``position`` (1..n within the group, in ``order``), inclusive
    running totals ``cum_<c>`` for ``sums`` and the previous row's value
    ``prev_<c>`` for ``previous`` (null on the group's first row), and the
    largest value over all earlier rows ``prev_max_<c>`` for ``maxes``.

    ``order`` must be a total order within each group (end it with a unique
    column) for the result to be deterministic. Group columns must not be
    null.

    The sliced rows are checkpointed to the shared checkpoint folder, so both
    uses of them see one set of range bounds, and the lineage is cut. With
    ``materialize`` the input is checkpointed as well: range partitioning
    samples its input in a separate job, so an expensive upstream (JSON
    parsing) would otherwise run twice.
    """
    sums = sums or []
    previous = previous or []
    maxes = maxes or []
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    if materialize:
        work_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    ranged = (df.repartitionByRange(*( [slices] if slices else []), *[F.col(g) for g in group], *order_cols)
              .withColumn("_slice", F.spark_partition_id()))
    in_slice = Window.partitionBy("_slice", *group).orderBy(*order_cols)
    running = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        "*",
        F.row_number().over(in_slice).alias("_lpos"),
        *[F.sum(F.col(c).cast("long")).over(running).alias(f"_lcum_{c}") for c in sums],
        *[F.lag(F.col(c)).over(in_slice).alias(f"_lprev_{c}") for c in previous],
        *[F.max(F.col(c)).over(in_slice.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_lmax_{c}")
          for c in maxes],
    )
    # The slices must be computed once: the carry table below and the final
    # join both read them, and two separate range exchanges could sample
    # different bounds from an upstream whose row order is not fixed. The
    # checkpoint keeps the (slice, group) hash partitioning.
    work_root(df.sparkSession)
    local = local.checkpoint(eager=True)
    # One row per (slice, group): its size, totals and last row. ``local`` is
    # already hash-partitioned on (slice, group), so this needs no exchange.
    carry = local.groupBy("_slice", *group).agg(
        F.max("_lpos").alias("_n"),
        *[F.max_by(F.col(f"_lcum_{c}"), F.col("_lpos")).alias(f"_s_{c}") for c in sums],
        *[F.max_by(F.col(c), F.col("_lpos")).alias(f"_last_{c}") for c in previous],
        *[F.max(F.col(c)).alias(f"_m_{c}") for c in maxes],
    )
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    by_slice = Window.partitionBy(*group).orderBy("_slice")
    carry = carry.select(
        "_slice", *group,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_cn"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_cs_{c}") for c in sums],
        *[F.lag(f"_last_{c}").over(by_slice).alias(f"_cp_{c}") for c in previous],
        *[F.max(f"_m_{c}").over(before).alias(f"_cm_{c}") for c in maxes],
    )
    joined = local.join(carry, on=["_slice", *group], how="inner")
    out = [c for c in df.columns]
    return joined.select(
        *out,
        (F.col("_lpos") + F.col("_cn")).cast("long").alias(position),
        *[(F.col(f"_lcum_{c}") + F.col(f"_cs_{c}")).alias(f"cum_{c}") for c in sums],
        *[F.when(F.col("_lpos") == 1, F.col(f"_cp_{c}")).otherwise(F.col(f"_lprev_{c}")).alias(f"prev_{c}")
          for c in previous],
        *[F.greatest(F.col(f"_lmax_{c}"), F.col(f"_cm_{c}")).alias(f"prev_max_{c}") for c in maxes],
    )
