"""Finding stretches of words that repeat with a period, such as looping or padded text.

A run is a stretch whose words equal those one period earlier, at least four
periods long. Periods are searched octave by octave, B to 2B - 1 words at a time:
a run is so long that a boundary between tiles of 2B words falls into its first
half, and from there the whole tile is solved on its own. Tiles overlap, so the
parts of a long run that they report can be stitched by document and period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .words import split_words

CHUNK = 1 << 20  # words that are searched together
LEAST_WORDS, LEAST_PERIODS = 6, 4
FRAGMENTS = "array<struct<start:bigint,end:bigint,period:bigint>>"
RUNS = "array<struct<start:bigint,period:bigint,length:bigint>>"


def z_function(words: list[int], upto: int) -> list[int]:
    """For each i below ``upto``: how many words from i on equal those from the start on."""
    n = len(words)
    z = [n] + [0] * (upto - 1)
    left = right = 0
    for i in range(1, upto):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def _solve_tile(words: np.ndarray, at: int, base: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, period) of the stretches through the boundary ``at``, for smallest periods of base to 2 base - 1 words."""
    z = z_function(words[at : at + 6 * base].tolist(), min(2 * base, len(words) - at))
    reach = 0  # how far a smaller period holds
    for q in range(1, len(z)):
        if q >= base and z[q] >= q and reach < 2 * q:
            back = min(2 * base, at)
            differ = np.flatnonzero(words[at - back : at] != words[at - back + q : at + q])
            start, end = at - back + (int(differ[-1]) + 1 if len(differ) else 0), at + q + z[q]
            # A stretch that ends inside the tile on both sides is whole, and may be too short.
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * q) or not len(differ) or end == at + 6 * base:
                yield start, end, q
        reach = max(reach, q + z[q])


def _fragments(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Every text's periodic stretches, tile by tile, in word numbers of the text."""
    # Texts stand in a row, each followed by a number that no other place has.
    words = np.concatenate([np.append(t, -i - 1) for i, t in enumerate(texts)])
    starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    longest, base, same = max(map(len, texts)), 1, words.astype(np.uint64)
    while LEAST_PERIODS * base <= longest:
        # Equal numbers in ``same`` mean equal stretches of ``base`` words, but for rare chances that the tile rules out.
        rows = np.resize(same, -(-len(same) // (2 * base)) * 2 * base).reshape(-1, 2 * base)
        for tile in np.flatnonzero((rows[:, base:] == rows[:, :1]).any(axis=1)):
            at = int(tile) * 2 * base
            text = int(np.searchsorted(starts, at, side="right")) - 1
            found[text] += [(a - int(starts[text]), b - int(starts[text]), q) for a, b, q in _solve_tile(words, at, base)]
        after = np.concatenate((same[base:], np.arange(base, dtype=np.uint64)))
        same = (same ^ (same >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + (after ^ (after >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        base *= 2
    return found


def periodic_fragments(texts: pd.Series) -> pd.Series:
    """Periodic stretches of each text, as overlapping parts that end where their tile ends."""
    found, chunk, size = [], [], 0
    numbers: dict[bytes, int] = {}
    for text in texts:
        words = split_words(text)
        chunk.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
        size += len(words)
        if size >= CHUNK:
            found += _fragments(chunk)
            chunk, size, numbers = [], 0, {}
    return pd.Series(found + (_fragments(chunk) if chunk else []), dtype=object)


def _collapsed(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Texts without the words from ``starts`` to ``ends`` (exclusive), joined by one space."""
    rows = []
    for text, first, last in zip(texts, starts, ends):
        words = split_words(text)
        if len(first):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, last, -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        rows.append(b" ".join(words).decode())
    return pd.Series(rows, dtype=object)


def stitch(fragments: DataFrame) -> DataFrame:
    """(row, runs): the runs that a row's fragments (row, start, end, period) make up, by start and period.

    Two stretches of one period that share at least a period of words are one
    stretch. A window holds the fragments of one period in one text.
    """
    along = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached - F.col("start") >= F.col("period"), 0).otherwise(1)
    parts = fragments.withColumn("opens", opens).withColumn("run", F.sum("opens").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    runs = parts.groupBy("row", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
    long_enough = (F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_PERIODS * F.col("period"))
    return runs.where(long_enough).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def find_runs(docs: DataFrame, text: str = "text", name: str = "periodic") -> DataFrame:
    """``docs`` with a struct ``name``: (runs, text), the periodic runs and the text with each run cut to its first period.

    Runs are (start, period, length) in words, by start and then period; each
    has its smallest period, is at least six words and four periods long, and
    can't be extended. Texts keep their words, joined by one space; null and
    empty texts have no runs and give an empty text. Every row stays, repeated
    ones too, and its columns with it, but for one named ``name``.
    """
    columns = [c for c in docs.columns if c != name]
    solve = F.pandas_udf(periodic_fragments, FRAGMENTS)
    solved = docs.select(F.struct(*docs.columns).alias("kept"), F.monotonically_increasing_id().alias("row"))
    solved = materialize(solved.withColumn("found", solve(F.col("kept")[text])), "periodic_fragments")
    runs = stitch(solved.where(F.size("found") > 0).select("row", F.inline("found")))
    # Only texts with fragments move.
    joined = solved.where(F.size("found") > 0).join(runs, "row", "left").select("kept", "runs")
    every = joined.union(solved.where(F.size("found") == 0).select("kept", F.lit(None).cast(RUNS).alias("runs")))
    every = every.select("kept", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))
    cut = F.transform("runs", lambda r: r["start"] + r["period"]), F.transform("runs", lambda r: r["start"] + r["length"])
    return every.select(*[F.col("kept")[c].alias(c) for c in columns], F.struct("runs", F.pandas_udf(_collapsed, "string")(F.col("kept")[text], *cut).alias("text")).alias(name))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with most periods, and digests of all runs and of the collapsed text."""
    found = find_runs(docs.select("doc_id", "text")).select("doc_id", F.col("periodic.runs").alias("runs"), F.col("periodic.text").alias("left"))
    more = lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best)
    top = F.aggregate("runs", F.get("runs", F.lit(0)), more)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.col("top.length") * 1000 / F.col("top.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("left").cast("binary"), 256).alias("collapsed_sha256"),
    )
