"""Joins, de-duplication and aggregation helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def keep_last_by_key(df: DataFrame, key: Sequence[str], order: Column | str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value (later overrides earlier)."""
    others = [c for c in df.columns if c not in key]
    o = F.col(order) if isinstance(order, str) else order
    best = F.max_by(F.struct(*others), o).alias("_last")
    return df.groupBy(*key).agg(best).select(*key, "_last.*")


def greatest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest row by ``order`` then the remaining columns (NULL lowest)."""
    rest = [c for c in df.columns if c not in key and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, "_best.*")


def union_tagged(parts: Sequence[tuple[DataFrame, str]], tag: str = "tag") -> DataFrame:
    """UNION ALL of differently parsed inputs, each tagged with its source."""
    tagged = [df.withColumn(tag, F.lit(name)) for df, name in parts]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def count_distinct_by(df: DataFrame, key: Sequence[str], value: str, name: str) -> DataFrame:
    """Exact distinct count of ``value`` per ``key`` in two aggregation levels.

    The first level groups by (key, value) and the second counts per key; both
    combine inside each task before shuffling, so a key holding a third of all
    rows never lands in one task as raw rows.
    """
    pairs = df.where(F.col(value).isNotNull()).select(*key, value).distinct()
    return pairs.groupBy(*key).agg(F.count(F.lit(1)).alias(name))
