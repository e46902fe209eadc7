"""SimHash near-duplicates, found by multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .components import smallest_reachable

#: (first bit, bits, radius): fingerprints within 4 bits differ by at most 1, 1 or 0 bits in one of these segments.
SEGMENTS = ((0, 21, 1), (21, 21, 1), (42, 22, 0))
#: The same guarantee from wider segments: 13 times the lookups, but 2,000 times fewer matches by chance.
WIDE_SEGMENTS = ((0, 32, 2), (32, 32, 1))
#: From this many fingerprints on, chance matches in the narrow segments cost more than the wide segments' lookups.
MANY = 1 << 24


def simhash(text: str | None, words: int = 4) -> int:
    """The 64-bit fingerprint of a text: a bit is 1 if it is 1 in over half of its shingles' hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text with fewer words than a shingle is one shingle; one without words has
    fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(tokens))
    digest = xxhash.xxh64_intdigest
    ones, n = np.zeros(64, np.int64), len(tokens) - width + 1
    for at in range(0, n, 65536):  # bounds the memory that a very long text takes
        spans = zip(starts[at : min(n, at + 65536)].tolist(), ends[at + width - 1 : at + width - 1 + 65536].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(i) for i in np.flatnonzero(2 * ones > n))


def fingerprints(docs: DataFrame, words: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint as a signed long) of every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([simhash(t, words) for t in batch.iloc[:, 1]], dtype=np.uint64).view(np.int64)
            yield pd.DataFrame({"k": batch.iloc[:, 0], "fingerprint": prints})

    kind = docs.schema[key].dataType.simpleString()
    out = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).mapInPandas(run, f"k {kind}, fingerprint long")
    return out.withColumnRenamed("k", key)


def _segment(fingerprint: Column, first: int, bits: int) -> Column:
    return F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit((1 << bits) - 1))


def _half_ball(segment: int, own: Column, bits: int, radius: int) -> Column:
    """The values within ``radius`` bits of ``own`` whose lowest differing bit is 0 there, and ``own`` itself."""
    flips = [sum(1 << b for b in chosen) for k in range(radius + 1) for chosen in combinations(range(bits), k)]
    masks = F.array(*[F.struct(F.lit(m).cast("long").alias("bits"), F.lit(m & -m).cast("long").alias("lowest")) for m in flips])
    free = F.filter(masks, lambda m: own.bitwiseAND(m["lowest"]) == 0)
    return F.transform(free, lambda m: F.struct(F.lit(segment).alias("segment"), own.bitwiseXOR(m["bits"]).alias("value")))


def close_pairs(prints: DataFrame, distance: int = 4, segments: Sequence[tuple[int, int, int]] = SEGMENTS) -> DataFrame:
    """Pairs (a, b) of the distinct ``fingerprint`` values that differ in at most ``distance`` bits.

    Every fingerprint stands in one table per segment, under that segment's
    value, and looks up the small Hamming ball around its own values. Two values
    that differ are found from the side whose lowest differing bit is 0, so half
    a ball is enough. Matches count after their whole distance is checked.
    """
    if sum(r + 1 for _, _, r in segments) <= distance:
        raise ValueError("the segments' radii must add up to more than the distance less their number")
    f = F.col("fingerprint")
    entries = F.array(*[F.struct(F.lit(i).alias("segment"), _segment(f, a, n).alias("value")) for i, (a, n, _) in enumerate(segments)])
    balls = [_half_ball(i, _segment(f, a, n), n, radius) for i, (a, n, radius) in enumerate(segments)]
    table = prints.select(f.alias("a"), F.inline(entries))
    lookups = prints.select(f.alias("b"), F.inline(F.concat(*balls)))
    differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Equal segment values find a pair from both sides; one is enough.
    once = (F.col("a") < F.col("b")) | (F.get(F.array(*[_segment(F.col("a"), x, n) for x, n, _ in segments]), F.col("segment"))
                                        != F.get(F.array(*[_segment(F.col("b"), x, n) for x, n, _ in segments]), F.col("segment")))
    return table.join(lookups, ["segment", "value"]).where((F.col("a") != F.col("b")) & (differ <= distance) & once).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id): rows whose fingerprints are linked, directly or over others, share a component.

    ``component_id`` is the component's smallest key. Copies collapse to one
    fingerprint inside tasks before anything is linked, so a group of any size
    costs one node. Null and empty texts have fingerprint 0 and are linked like
    any other; a null key gets a component, but never names one with other keys.
    """
    prints = materialize(fingerprints(docs, words, key, text), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "fingerprint_nodes")
    segments = SEGMENTS if nodes.count() < MANY else WIDE_SEGMENTS
    member = smallest_reachable(close_pairs(nodes.select("fingerprint"), distance, segments))
    labelled = nodes.join(member.select(F.col("a").alias("fingerprint"), F.col("b").alias("root")), "fingerprint", "left")
    labelled = labelled.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    named = labelled.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that with the smallest key.

    Rows that repeat a key are the same document and stay or go together; rows
    without a key can't be told apart and stay.
    """
    others = near_duplicates(docs, words, distance, key, text).where(F.col(key) != F.col("component_id"))
    return docs.join(others.select(key).distinct(), key, "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document that it is linked to."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
