"""Totals as they were known at a moment: as-of aggregation over arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Half a year: most keys have several facts in a slice, and the busiest key is still spread over many tasks.
SLICE_SECONDS = 180 * 86_400


def totals_as_of(
    moments: DataFrame, facts: DataFrame, key: str, at: str, arrived: str, sums: dict[str, str], slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """``moments`` with the sums of the facts of the same ``key`` that had ``arrived`` before ``at``.

    ``sums`` maps a new column's name to the column of ``facts`` to add up; a
    moment without earlier facts gets 0. Keys and times must not be null.

    Facts of one instant combine inside tasks first. A key's time line is cut
    into slices of ``slice_seconds``: one task sums up within a slice, and the
    totals of all earlier slices, at most one small row for each key and slice,
    are added. So a key that holds a third of all facts is spread over its slices.
    """
    names = list(sums)
    instants = facts.groupBy(F.col(key).alias("_key"), F.col(arrived).alias("_at")).agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    kinds = {f.name: f.dataType for f in instants.schema if f.name in names}
    wanted = moments.select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), *[F.lit(0).cast(kinds[n]).alias(n) for n in names], F.struct(*moments.columns).alias("_row")
    )
    in_slices = lambda df: df.withColumn("_slice", F.floor(F.unix_micros("_at") / (slice_seconds * 1_000_000)))
    line = in_slices(wanted.unionByName(instants, allowMissingColumns=True))
    # Moments come before facts of their own instant.
    within = Window.partitionBy("_key", "_slice").orderBy("_at", F.col("_row").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # Slice totals need no instants: they combine inside tasks, straight from the facts.
    plain = facts.select(F.col(key).alias("_key"), F.col(arrived).alias("_at"), *[F.col(c).cast(kinds[n]).alias(n) for n, c in sums.items()])
    totals = in_slices(wanted.drop("_row").unionByName(plain))
    before = totals.groupBy("_key", "_slice").agg(*[F.sum(n).alias(n) for n in names]).select(
        "_key", "_slice", *[F.sum(n).over(earlier).alias(f"_before_{i}") for i, n in enumerate(names)]
    )
    summed = line.select("_key", "_slice", "_row", *[F.sum(n).over(within).alias(n) for n in names]).where("_row is not null")
    total = lambda i, n: (F.col(n) + F.coalesce(F.col(f"_before_{i}"), F.lit(0).cast(kinds[n]))).cast(kinds[n]).alias(n)
    kept = [F.col("_row")[c].alias(c) for c in moments.columns if c not in names]
    return summed.join(before, ["_key", "_slice"]).select(*kept, *[total(i, n) for i, n in enumerate(names)])
