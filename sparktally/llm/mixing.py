"""Mixing sources to target weights with proportionate-fair (Pfair) schedules of blocks.

A source with a share of p is owed one block every 1/p slots: its i-th block is
released at i/p and due at (i + 1)/p. One queue over all sources would have to be
worked off slot by slot, so sources are paired instead, the two lightest first,
and pairs with pairs, until one is left. Between the two of a pair the block
whose time comes first, by the middle of release and deadline, runs first. That
merge has a closed form: every row finds its slot on its own, with exact weights
however long the tables are.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .numbering import number_within

#: Weights are whole numbers that add up to about this much.
PARTS = 10**15
#: A slot holds half a block: a source is at most 1.7 slots, so less than one block, from its target.
HALVES = 2
TURNS = "array<struct<whole:decimal(17,0),own:decimal(17,0),first:boolean>>"


def pairings(weights: Mapping[str, float]) -> dict[str, list[tuple[int, int, bool]]]:
    """For each source: the pairs that it stands in, smallest first, as (weight of the pair, own weight in it, whether it is the first of the two).

    Weights that are zero, negative or not finite count as the least weight there
    is, so that such sources come last, one block after the other.
    """
    usable = {s: w if 0 < w < float("inf") else 0.0 for s, w in weights.items()}
    total = sum(usable.values()) or 1.0
    heap = [(max(1, round(w / total * PARTS)), i, [s]) for i, (s, w) in enumerate(sorted(usable.items()))]
    heapq.heapify(heap)
    turns: dict[str, list[tuple[int, int, bool]]] = {s: [] for s in usable}
    while len(heap) > 1:
        (a, i, first), (b, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        for names, own, is_first in ((first, a, True), (second, b, False)):
            for name in names:
                turns[name].append((a + b, own, is_first))
        heapq.heappush(heap, (a + b, i, first + second))
    return turns


def slot_of(block: Column, turns: Column) -> Column:
    """The slot of a source's ``block`` (from 0): its place in the merge of each pair, from the smallest pair up.

    Block i of a share own/whole stands at (i + 1/2) whole/own; of two that fall together the first source's goes first.
    """
    def merged(place: Column, turn: Column) -> Column:
        times = (place * 2 + 1).cast("decimal(20,0)") * turn["whole"]
        due = F.call_function("div", times + F.when(turn["first"], turn["own"] * 2 - 1).otherwise(0), turn["own"] * 2)
        return due - F.when(turn["first"], 1).otherwise(0)

    return F.aggregate(turns, block.cast("bigint"), merged)


def source_weights(named: DataFrame, weights: Mapping[str, float] | None, smoothing: float) -> dict[str, float]:
    """The weight of every ``source`` there is: as given, or its row count to the power of ``smoothing``.

    One number for each source passes through the driver.
    """
    counts = {r["source"]: r["count"] for r in named.groupBy("source").count().collect()}
    if weights is None:
        return {s: n**smoothing for s, n in counts.items()}
    return {s: float(weights.get(s[1:], 0.0)) if s else 0.0 for s in counts}


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, block_rows: int = 8, smoothing: float = 0.7,
    key: str = "doc_id", source: str = "source",
) -> DataFrame:
    """Add ``mix_slot`` (long), ``mix_place`` (int, the row's place in its slot): reading rows by both mixes the sources.

    Every row stays, once. A source's rows are dealt in a hash order of their
    key into slots of half of ``block_rows``; at any slot, what a source has had
    is less than one block away from its weight. Given ``weights`` hold for the
    sources that they name, and the others come last. Without them a source
    weighs its row count to the power of ``smoothing``: below 1, small sources
    stand out more than they would by size.

    A source that has run out leaves its later slots empty, so the others go on
    in proportion to their weights. Rows without a source form a source of their
    own; repeated rows get places of their own; an empty table stays empty.
    Existing columns named ``mix_slot`` or ``mix_place`` are replaced.
    """
    if block_rows % HALVES:
        raise ValueError("a block must have an even number of rows")
    rows = block_rows // HALVES
    columns = [c for c in docs.columns if c not in ("mix_slot", "mix_place")]
    named = docs.select(
        F.struct(*docs.columns).alias("kept"), F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("source"),
        F.xxhash64(F.lit("mix"), F.col(key)).alias("hash"),
    )
    turns = pairings(source_weights(named, weights, smoothing))
    paired = docs.sparkSession.createDataFrame([(s, [tuple(map(str, t[:2])) + (t[2],) for t in ts]) for s, ts in turns.items()],
                                               "source string, turns array<struct<whole:string,own:string,first:boolean>>")
    numbered = number_within(named, "source", [F.col("hash")], [F.col("hash")], "row")
    placed = numbered.join(paired.select("source", F.col("turns").cast(TURNS).alias("turns")), "source")
    return placed.select(
        *[F.col("kept")[c].alias(c) for c in columns],
        slot_of(F.floor(F.col("row") / rows), F.col("turns")).alias("mix_slot"), (F.col("row") % rows).cast("int").alias("mix_place"),
    )


def in_mixed_order(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """``docs`` sorted so that reading them from the first file to the last mixes the sources."""
    mixed = mix_sources(docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source"), weights)
    return mixed.orderBy("mix_slot", "mix_place").select("document.*")


def mixing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources, weighted by their smoothed sizes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs)
