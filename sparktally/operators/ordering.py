"""Sorts, positions, top-k and group heads that stay parallel when keys are skewed.

A ``row_number`` over an unpartitioned window, or over a window partitioned by a
hot key, sends all (or a third of all) rows to one task. The position operators
here range-partition on the full sort key instead, so Spark's sampled range
boundaries split even the hottest group across tasks, and turn per-partition
counts (one small row per partition and group) into offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def range_sorted(df: DataFrame, order: Sequence[Column | str], groups: Sequence[str] = ()) -> DataFrame:
    """Range-partition and sort by (groups, order, row id); add each row's partition ``_pid`` and id ``_mid``."""
    sort_key = [F.col(g).asc_nulls_first() for g in groups] + _cols(order) + [F.col("_tie")]
    return (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .drop("_tie")
    )


def positions(
    df: DataFrame,
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based ``name`` column: each row's place in ``order``, restarting per ``groups``.

    Rows that tie on every order column take consecutive positions in any order;
    callers project away columns that differ between such rows first. A row id
    is the last sort key, so even a group of identical rows holding a third of
    the data is split across range partitions. The data is range-partitioned
    once on (groups, order, row id) and stored with each row's partition and
    place in it; per-partition and per-group counts from the stored rows (a
    table of at most partitions + groups rows) become offsets. Storing the
    sorted rows once makes the counts and the positions read the very same
    rows, even when executors are lost and tasks run again.

    The result is not ordered; sort by ``name`` where order matters.
    """
    stored = materialize(range_sorted(df, order, groups), "ranked")
    part_keys = ["_pid", *groups]
    summary = stored.groupBy(*part_keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    renamed = [f"_o{i}" for i in range(len(part_keys))]
    offsets = summary.select(
        *[F.col(k).alias(r) for k, r in zip(part_keys, renamed)],
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    if not groups:
        # One row per partition: bounded by the partition count.
        offsets = F.broadcast(offsets)
    cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(part_keys, renamed)]
    joined = stored.join(offsets, on=cond).drop(*renamed)
    return joined.withColumn(
        name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    ).drop("_pid", "_mid", "_first", "_offset")


def top_k(
    df: DataFrame, k: int, order: Sequence[Column | str], rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    Planned as TakeOrderedAndProject: each task keeps its own k best rows, and
    only those k rows per task meet in the final merge.
    """
    order_cols = _cols(order)
    best = df.orderBy(*order_cols).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order_cols)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column | str], rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group. Spark inserts a per-task group limit before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def one_per_score(df: DataFrame, score: str, winner: Column) -> DataFrame:
    """Keep one row per distinct ``score``: the row with the greatest ``winner`` value.

    A partial aggregation, so a score shared by a third of all rows is reduced
    inside each task before the shuffle.
    """
    others = [c for c in df.columns if c != score]
    best = F.max_by(F.struct(*others), winner).alias("_best")
    return df.groupBy(score).agg(best).select(score, "_best.*").select(*df.columns)


def top_k_distinct(
    df: DataFrame, k: int, score: str, winner: Column, rank: str = "rank"
) -> DataFrame:
    """The ``k`` highest distinct scores, one row each (the greatest ``winner``)."""
    return top_k(one_per_score(df, score, winner), k, [F.col(score).desc()], rank)


def nulls_last_key(cols: Sequence[str]) -> Column:
    """An orderable struct that sorts ascending by ``cols`` with NULLs after values."""
    fields = []
    for c in cols:
        fields += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    return F.struct(*fields)


def attach_group_head(
    df: DataFrame, group: str, order: Sequence[str], head_cols: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Pair every row but the first of each group with the first row's ``head_cols``.

    The head is found with a partial ``min`` aggregation (no window over a hot
    group). Rows are stored with an id first, so that exactly one row is left
    out where several equal the head, also when tasks run again.
    """
    cols = list(dict.fromkeys([group, *keep, *order, *head_cols]))
    rows = materialize(df.select(*cols, F.monotonically_increasing_id().alias("_id")), "group_rows")
    first = F.min(F.struct(nulls_last_key(order).alias("key"), "_id", F.struct(*head_cols).alias("cols")))
    heads = rows.groupBy(group).agg(first.alias("_head")).select(
        group, F.col("_head._id").alias("_head_id"), *[F.col(f"_head.cols.{c}").alias(f"head_{c}") for c in head_cols]
    )
    later = rows.join(heads, group).where(F.col("_id") != F.col("_head_id"))
    return later.select(group, *keep, *[f"head_{c}" for c in head_cols])
