"""Removing long passages that repeat across documents, with a compacted De Bruijn graph of their words.

Every window of 13 words is an edge of the graph. Only windows that can repeat
become rows: each window is anchored at the least-hashed seven words in it, and
an anchor that one document alone holds rules its windows out. Edges that many
documents share are joined into paths while no document enters or leaves
between them, and a path is looked up in the documents by its two ends only.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .words import WordHashes, sequence_hashes, split_words

WINDOW = 13
ANCHOR = 7
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # of the two hashes that make a window's key
LOW, MARK = 0xFFFFFFFF, 0x7FFFFFFF
ROWS = 1 << 19  # windows that a task hands on at a time


def _mark(text: Column) -> Column:
    """31 bits of the text's CRC-32."""
    return F.crc32(text.cast("binary")).bitwiseAND(F.lit(MARK))


def _anchors(hashes: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a text's anchors in their order, and for each window the number of its anchor; the first of equal ones counts."""
    grams = sequence_hashes(hashes, anchor, FACTORS[0])
    if len(hashes) < window:
        return grams[:0], np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, window - anchor + 1)
    places = np.arange(len(views)) + views.argmin(axis=1)
    number = np.cumsum(np.diff(places, prepend=places[0]) != 0)
    return grams[places[np.flatnonzero(np.diff(places, prepend=-1))]], number


def _signatures(docs: DataFrame, kind: str, window: int, anchor: int) -> DataFrame:
    """(k, mark, n, digest, anchors) of every text ``t`` with a window: its checksum, words, 128-bit digest and anchors."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for k, text in zip(batch["k"], batch["t"]):
                words = split_words(text)
                if len(words) >= window:
                    found = _anchors(hashes(words), window, anchor)[0]
                    rows.append((k, crc32(text.encode()) & MARK, len(words), xxhash.xxh3_128_digest(b" ".join(words)), found.view(np.int64)))
            yield pd.DataFrame(rows, columns=["k", "mark", "n", "digest", "anchors"])

    return docs.mapInPandas(run, f"k {kind}, mark long, n long, digest binary, anchors array<long>")


def _windows(docs: DataFrame, kind: str, window: int, anchor: int) -> DataFrame:
    """(k, place, h1, h2, after): the windows of each text ``t`` whose anchors' numbers lie in its ``ranges``.

    ``place`` holds the text's checksum above the number of the first word, so
    texts that share a key keep apart. ``h1`` and ``h2`` are 96 bits of the
    window's hash, ``after`` 31 bits of the word after it, -1 at the text's end.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            keys, parts, size = [], [], 0
            for k, mark, text, firsts, lasts in zip(batch["k"], batch["mark"], batch["t"], batch["firsts"], batch["lasts"]):
                words = hashes(split_words(text))
                found, number = _anchors(words, window, anchor)
                wanted = np.zeros(len(found) + 1, np.int64)
                np.add.at(wanted, firsts, 1)
                np.add.at(wanted, np.asarray(lasts) + 1, -1)
                at = np.flatnonzero(np.cumsum(wanted)[number] > 0)
                after = np.append((words >> np.uint64(33)).view(np.int64), -1)
                keys += [k] * len(at)
                h1, h2 = (sequence_hashes(words, window, f)[at].view(np.int64) for f in FACTORS)
                parts.append(np.stack([(mark << 32) + at, h1, h2 >> 32, after[at + window]]))
                size += len(at)
                if size > ROWS:
                    yield rows_of(keys, parts)
                    keys, parts, size = [], [], 0
            if keys:
                yield rows_of(keys, parts)

    def rows_of(keys: list, parts: list[np.ndarray]) -> pd.DataFrame:
        place, h1, h2, after = np.concatenate(parts, axis=1)
        return pd.DataFrame({"k": keys, "place": place, "h1": h1, "h2": h2.astype(np.int32), "after": after.astype(np.int32)})

    return docs.mapInPandas(run, f"k {kind}, place long, h1 long, h2 int, after int")


def _ranges_to_search(signatures: DataFrame) -> DataFrame:
    """(k, mark, firsts, lasts): the ranges of each text's anchors that documents with other keys hold, too."""
    anchors = signatures.select("k", "mark", F.posexplode("anchors").alias("i", "anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("k").alias("low"), F.max("k").alias("high")).where("low <> high").select("anchor")
    # Stored, so that adaptive execution can split the join at an anchor that very many texts hold.
    shared = materialize(shared, "repeat_anchors")
    rank = F.dense_rank().over(Window.partitionBy("k", "mark").orderBy("i"))
    runs = anchors.join(shared, "anchor", "left_semi").select("k", "mark", "i", (F.col("i") - rank).alias("run"))
    ranges = runs.groupBy("k", "mark", "run").agg(F.min("i").alias("first"), F.max("i").alias("last"))
    return ranges.groupBy("k", "mark").agg(F.collect_list(F.struct("first", "last")).alias("r")).select(
        "k", "mark", F.col("r.first").alias("firsts"), F.col("r.last").alias("lasts")
    )


def _path_ends(windows: DataFrame) -> DataFrame:
    """(h1, h2, source, path, offset, head, tail): the first and the last edge of every unbranched path of shared edges.

    An edge lies at the first document that holds it. It continues the edge
    before it there if that one is always followed by the same word, and both
    occur equally often: then every document has them one word apart.
    """
    edges = windows.groupBy("h1", "h2").agg(
        F.min("k").alias("source"), F.max("k").alias("other"), F.min_by("place", "k").alias("place"),
        F.count(F.lit(1)).alias("n"), F.min("after").alias("after"), F.max("after").alias("last_after"),
    ).where("source <> other")
    along = Window.partitionBy("source").orderBy("place")
    leads = F.when((F.col("after") == F.col("last_after")) & (F.col("after") >= 0), F.struct(F.col("place") + 1, "n"))
    follows = F.lag(leads).over(along) == F.struct("place", "n")
    steps = edges.withColumn("head", ~F.coalesce(follows, F.lit(False)))
    path = F.last(F.when(F.col("head"), F.col("place")), ignorenulls=True).over(along)
    steps = steps.select("*", path.alias("path"), F.lead("head", 1, True).over(along).alias("tail"))
    return steps.where("head or tail").select("h1", "h2", "source", "path", (F.col("place") - F.col("path")).alias("offset"), "head", "tail")


def repeated_spans(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, mark, starts, ends): the passages of each text that documents with smaller keys hold, too.

    A passage is a stretch of words (``ends`` is exclusive) covered by windows
    of ``window`` words; stretches may overlap. ``mark`` is 31 bits of the text's CRC-32.
    Documents whose words are all the same collapse to the one with the
    smallest key before anything is compared. Rows with a null key and texts
    shorter than a window take no part; rows that share a key count as one
    document, each with its own text.
    """
    if window <= ANCHOR:
        raise ValueError(f"a window needs more than {ANCHOR} words")
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).alias("k"), F.col(text).alias("t"))
    signatures = materialize(_signatures(texts, kind, window, ANCHOR), "repeat_signatures")
    first = signatures.groupBy("digest").agg(F.min("k").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    copies = materialize(signatures.join(first, "digest").where("k > first").select("k", "mark", "n"), "repeat_copies")
    originals = signatures.join(copies, ["k", "mark"], "left_anti")
    ranges = materialize(_ranges_to_search(originals), "repeat_ranges")
    searched = texts.withColumn("mark", _mark(F.col("t"))).join(ranges, ["k", "mark"])
    windows = materialize(_windows(searched.select("k", "mark", "t", "firsts", "lasts"), kind, window, ANCHOR), "repeat_windows")
    ends = materialize(_path_ends(windows), "repeat_paths")
    met = windows.join(ends, ["h1", "h2"]).where("k <> source").select("k", "place", "source", "path", "offset", "head", "tail")
    # A path counts where both of its ends stand at their distance.
    spans = met.groupBy("k", "source", "path", (F.col("place") - F.col("offset")).alias("start")).agg(
        F.max("head").alias("head"), F.max("tail").alias("tail"), F.max("place").alias("end")
    ).where("head and tail")
    spans = spans.select(
        "k", F.shiftright("start", 32).alias("mark"), F.col("start").bitwiseAND(F.lit(LOW)).alias("start"),
        (F.col("end").bitwiseAND(F.lit(LOW)) + window).alias("end"),
    ).union(copies.select("k", "mark", F.lit(0).cast("long"), "n"))
    return spans.groupBy("k", "mark").agg(F.collect_set(F.struct("start", "end")).alias("s")).select(
        F.col("k").alias(key), "mark", F.col("s.start").alias("starts"), F.col("s.end").alias("ends")
    )


def _without_spans(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for text, first, last in zip(texts, starts, ends):
        words = split_words(text)
        kept = words
        if first is not None:
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, last, -1)
            kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return pd.DataFrame(rows, columns=["words", "removed", "text"])


def remove_repeats(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text", name: str = "without_repeats") -> DataFrame:
    """``docs`` with a struct ``name``: (words, removed, text), the text without the passages of :func:`repeated_spans`.

    Kept words are joined by one space; null and empty texts give an empty one.
    Every row stays, and its columns with it, but for one named ``name``.
    """
    spans = materialize(repeated_spans(docs, window, key, text), "repeat_spans")
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("k"), _mark(F.col(text)).alias("mark"))
    found = packed.join(spans.withColumnRenamed(key, "k"), ["k", "mark"], "left")
    result = F.pandas_udf(_without_spans, "words long, removed long, text string")(F.col("row")[text], "starts", "ends")
    return found.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != name], result.alias(name))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words every document has and loses to earlier documents, and a digest of what it keeps."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select(
        "doc_id", F.col("without_repeats.words").alias("n_words"), F.col("without_repeats.removed").alias("n_removed"),
        F.sha2(F.col("without_repeats.text").cast("binary"), 256).alias("kept_sha256"),
    )
