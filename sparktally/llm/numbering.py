"""Gapless row numbers inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: str, spread_by: Sequence[Column], order: Sequence[Column], name: str, buckets: int = 1024) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group``, without gaps.

    Each group is dealt into ``buckets`` hash buckets by ``spread_by``, so that a
    group holding a third of all rows is numbered by many tasks. Bucket counts,
    at most groups x buckets small rows however large the table is, become
    offsets; rows are ordered inside their bucket only. ``spread_by`` and
    ``order`` must be functions of the row, so that a task that runs again
    numbers its rows alike. ``group`` must not be null.
    """
    bucket = F.pmod(F.xxhash64(*spread_by), F.lit(buckets)).cast("int")
    return number_by_bucket(df, group, bucket, order, name)


def number_by_bucket(df: DataFrame, group: str, bucket: Column, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group``, by ``bucket`` and then by ``order``, without gaps.

    One task numbers a group's rows of one bucket, so buckets must be small; the
    offsets are one small row for each group and bucket. Neither may be null.
    """
    kept = [c for c in df.columns if c != name]
    keys = [f"order_{i}" for i in range(len(order))]
    # The input travels in one column, so no name of its own can clash.
    rows = df.select(F.struct(*df.columns).alias("kept"), F.col(group).alias("group"), bucket.alias("bucket"), *[c.alias(k) for c, k in zip(order, keys)])
    before = Window.partitionBy("group").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("group", "bucket")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("group", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    )
    place = F.row_number().over(Window.partitionBy("group", "bucket").orderBy(*keys))
    numbered = rows.withColumn("place", place).join(offsets, ["group", "bucket"])
    return numbered.select(*[F.col("kept")[c].alias(c) for c in kept], (F.col("before") + F.col("place") - 1).cast("bigint").alias(name))
