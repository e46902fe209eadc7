"""Benchmark decontamination: latent semantic search for passages that resemble benchmark items, then word-by-word checks.

Passages are TF-IDF vectors over hashed words. A randomised singular value
decomposition of all passages gives a latent space in which every window of
every document is compared with every item. Rare or few words can place a copy
far from its item there, so places that share runs of three words with an item
count as close, too. Close places are then verified by their longest common
subsequence with the item, and by the item's answer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FEATURES = 8192  # words share a feature by the low 13 bits of their 16-bit number
PASSAGE, BLOCK, WINDOW = 32, 8, 3  # words in a passage; words in a block; blocks in a search window
PAD = FEATURES  # stands between documents, and weighs nothing
CHUNK = 1 << 16  # words that are in memory as vectors at a time
TARGETS = 2048  # parts of items that are compared with them at a time


class _Numbers(dict):
    """16-bit numbers of words, remembered while there are not too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        number = self[word] = crc32(word) & 0xFFFF
        return number


def word_numbers(text: str | None, numbers: dict) -> np.ndarray:
    return np.array([numbers[w] for w in WORD.findall((text or "").lower().encode())], dtype=np.uint16)


def encode(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, words): each text as 16-bit word numbers, two bytes a word."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = _Numbers()
        for batch in batches:
            yield pd.DataFrame({"k": batch.iloc[:, 0], "words": [word_numbers(t, numbers).tobytes() for t in batch.iloc[:, 1]]})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("k"), F.col(text).alias("t")).mapInPandas(run, f"k {kind}, words binary")


def _chunks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, list[tuple[int, int]]]]:
    """Features of many texts in a row, padded between them, with (text's place, start) of each; long texts come in overlapping parts."""
    part = CHUNK - PASSAGE * 2
    flat, starts, size = [], [], 0
    for i, raw in enumerate(texts):
        words = np.frombuffer(raw, np.uint16)
        for at in range(0, max(1, len(words)), part - PASSAGE * 4):
            piece = words[at : at + part] % FEATURES
            length = -(-(len(piece) + BLOCK * WINDOW) // PASSAGE) * PASSAGE
            if size + length > CHUNK:
                yield np.concatenate(flat), starts
                flat, starts, size = [], [], 0
            starts.append((i, at, size))
            flat += [piece, np.full(length - len(piece), PAD, np.uint16)]
            size += length
            if at + part >= len(words):
                break
    if flat:
        yield np.concatenate(flat), starts


def inverse_frequencies(encoded: DataFrame) -> np.ndarray:
    """The weight of every feature from the number of documents that hold it; 0 for padding.

    Words that a twentieth of the documents or more hold weigh next to nothing:
    they say which language a passage is in, not what it says.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for raw in batch["words"]:
                here = np.zeros(FEATURES, bool)
                here[np.frombuffer(raw, np.uint16) % FEATURES] = True
                seen += here
                n += 1
        yield pd.DataFrame({"feature": np.arange(FEATURES + 1), "n": np.append(seen, n)})

    sums = encoded.select("words").mapInPandas(run, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(FEATURES + 1)
    n[sums["feature"]] = sums["n"]
    return np.append(np.maximum(0.1, np.log((n[-1] + 1) / (n[:-1] + 1) / 20)), 0).astype(np.float32)


def latent_space(encoded: DataFrame, idf: np.ndarray, rank: int = 96, seed: int = 1) -> np.ndarray:
    """(features + 1) x rank: maps words to whitened coordinates along the passages' leading singular vectors.

    With A the matrix of all passages' unit TF-IDF rows and R a random one, each
    task sums its part of A'A R, Spark adds the parts feature by feature, and the
    driver finishes with a matrix of fixed size: the Nystroem form of the
    randomised decomposition.
    """
    start = np.random.default_rng(seed).standard_normal((FEATURES + 1, rank)).astype(np.float32)
    columns = [f"c{i}" for i in range(rank)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, weighted = np.zeros((FEATURES + 1, rank), np.float32), start * idf[:, None]
        for batch in batches:
            for flat, _ in _chunks(list(batch["words"])):
                weights = idf[flat]
                norm = np.square(weights).reshape(-1, PASSAGE).sum(axis=1)
                rows = weighted[flat].reshape(-1, PASSAGE, rank).sum(axis=1) / np.maximum(norm, 1e-6)[:, None]
                order = np.argsort(flat, kind="stable")
                words = flat[order]
                first = np.flatnonzero(np.diff(words, prepend=-1 if not len(words) else int(words[0]) - 1))
                # Summed along rows of memory; along columns it takes ten times as long.
                spread = np.take(np.ascontiguousarray(rows.T), order // PASSAGE, axis=1)
                total[words[first]] += np.add.reduceat(spread, first, axis=1).T
        total *= idf[:, None]
        yield pd.DataFrame(total[:-1], columns=columns).assign(feature=np.arange(FEATURES))

    parts = encoded.select("words").mapInPandas(run, ", ".join(f"{c} float" for c in columns) + ", feature int")
    summed = parts.groupBy("feature").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    z = np.zeros((FEATURES, rank))
    z[summed["feature"]] = summed[columns]
    core = start[:-1].astype(float).T @ z
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    kept = values > max(values.max(initial=0), 1e-12) * 1e-9
    u, s, _ = np.linalg.svd(z @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)
    return np.vstack([u / np.maximum(s, 1e-9), np.zeros((1, u.shape[1]))]).astype(np.float32) * idf[:, None]


def common_length(item: np.ndarray, words: np.ndarray) -> int:
    """The length of the longest common subsequence, a bit per word of the item."""
    masks: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        masks[w] = masks.get(w, 0) | 1 << i
    full = row = (1 << len(item)) - 1
    for w in words.tolist():
        if hit := row & masks.get(w, 0):
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _parts(words: np.ndarray) -> list[np.ndarray]:
    """An item in parts no longer than a search window; the last one ends with the item."""
    size = BLOCK * WINDOW
    last = max(0, len(words) - size)
    return [words[at : at + size] for at in [*range(0, last, size), last]]


def _runs(features: np.ndarray) -> np.ndarray:
    """A number for every three features in a row."""
    x = features.astype(np.int64)
    return (x[:-2] * (PAD + 1) + x[1:-1]) * (PAD + 1) + x[2:]


class SharedRuns:
    """Finds where texts share two runs of three words, or more, with an item of ``items``.

    An item of 8 words or more keeps two such runs if a fifth of its words is
    replaced or left out, wherever they stand, and so does an answer of four
    words or more that stands unchanged.
    """

    def __init__(self, items: list[np.ndarray]) -> None:
        runs = [np.unique(_runs(w % FEATURES)) for w in items]
        order = np.argsort(np.concatenate(runs), kind="stable")
        self.runs = np.concatenate(runs)[order]
        self.items = np.repeat(np.arange(len(items)), [len(r) for r in runs])[order]
        self.reach = np.array([len(w) + BLOCK * WINDOW for w in items])
        self.hashed = np.zeros(1 << 20, bool)  # passes over most of a text without a search
        self.hashed[self.runs % len(self.hashed)] = True

    def places(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, item) of each run that another run of the same item follows within the item's reach."""
        runs = _runs(flat)
        at = np.flatnonzero(self.hashed[runs % len(self.hashed)])
        first, end = (np.searchsorted(self.runs, runs[at], side) for side in ("left", "right"))
        n = end - first
        place, item = np.repeat(at, n), self.items[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
        order = np.lexsort((place, item))
        place, item = place[order], item[order]
        near = np.flatnonzero((item[1:] == item[:-1]) & (np.diff(place) <= self.reach[item[1:]]))
        return place[near], item[near]


def search(encoded: DataFrame, items: list[tuple[int, np.ndarray]], space: np.ndarray, cosine: float, same: float, reworded: float, answer_words: int, key: str) -> DataFrame:
    """(key, item_id, overlap, cosine) of the documents that hold one of ``items``."""
    parts = [_parts(w) for _, w in items]
    owner = np.repeat(np.arange(len(items)), [len(p) for p in parts])
    targets = _unit(np.array([space[w % FEATURES].sum(axis=0) for p in parts for w in p], np.float32))
    # Part of a window that is longer than its item says something else.
    least = np.array([cosine * min(1.0, len(w) / (BLOCK * WINDOW)) ** 0.5 for p in parts for w in p], np.float32)
    known = [(Counter(w.tolist()), w[-answer_words:].tobytes()) for _, w in items]
    shared = SharedRuns([w for _, w in items])

    def verify(words: np.ndarray, at: int, item: int) -> float:
        target = items[item][1]
        near = words[max(0, at - len(target)) : at + BLOCK * WINDOW + len(target)]
        times = known[item][0]
        if sum(times[w] for w in times.keys() & near.tolist()) < min(same, reworded) * len(target):
            return 0.0
        share = common_length(target, near) / len(target)
        if share >= same:
            return share
        place = near.tobytes().find(known[item][1])
        while place % 2 and place > 0:  # a match must start at a whole word
            place = near.tobytes().find(known[item][1], place + 1)
        return share if share >= reworded and place >= 0 else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, keys, best = list(batch["words"]), batch["k"].tolist(), {}
            for flat, starts in _chunks(texts):
                blocks = space[flat].reshape(-1, BLOCK, space.shape[1]).sum(axis=1)
                windows = blocks.copy()
                for i in range(1, WINDOW):
                    windows[:-i] += blocks[i:]
                windows = _unit(windows)
                place, item = shared.places(flat)
                close = [place // BLOCK * len(items) + item]
                for at in range(0, len(targets), TARGETS):
                    w, part = np.nonzero(windows @ targets[at : at + TARGETS].T >= least[at : at + TARGETS])
                    close.append(w * len(items) + owner[at + part])
                places = np.array([s for _, _, s in starts])
                for w, item in zip(*(x.tolist() for x in np.divmod(np.unique(np.concatenate(close)), len(items)))):
                    i, at, begin = starts[np.searchsorted(places, w * BLOCK, side="right") - 1]
                    if share := verify(np.frombuffer(texts[i], np.uint16), at + w * BLOCK - begin, item):
                        best[i, item] = max(best.get((i, item), (0.0, 0.0)), (share, float((targets[owner == item] @ windows[w]).max())))
            yield pd.DataFrame([(keys[i], items[item][0], *found) for (i, item), found in best.items()], columns=["k", "item_id", "overlap", "cosine"])

    kind = encoded.schema["k"].dataType.simpleString()
    return encoded.mapInPandas(run, f"k {kind}, item_id long, overlap double, cosine double").withColumnRenamed("k", key)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, cosine: float = 0.5, same: float = 0.8, reworded: float = 0.6, answer_words: int = 5,
    least_words: int = 8, items_at_once: int = 5000, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """(key, item_id, overlap, cosine): one row for each benchmark item that a document holds.

    A window counts as a copy if the longest common subsequence has ``same`` of
    the item's words, and as a paraphrase if it has ``reworded`` of them and the
    item's answer, its last ``answer_words`` words, stands there unchanged. Windows
    are looked at if their latent vector is within ``cosine`` of a part of the item,
    or if they share runs of words with it (:class:`SharedRuns`).
    Items of fewer than ``least_words`` words say too little to be found and are
    left out, like null ones; null and empty documents hold nothing. Items are
    searched ``items_at_once``, so that what tasks carry stays bounded.
    """
    encoded = materialize(encode(docs, key, text), "word_numbers")
    idf = inverse_frequencies(encoded)
    space = latent_space(encoded, idf)
    usable = benchmark.where(F.col("item_id").isNotNull() & (F.length("text") > 0)).select("item_id", "text").distinct()
    rounds = -(-usable.count() // items_at_once)
    found = encoded.select(F.col("k").alias(key), F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("overlap"), F.lit(0.0).alias("cosine")).limit(0)
    for i in range(rounds):
        rows = usable.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == i).orderBy("item_id", "text").collect()
        items = [(r["item_id"], w) for r in rows if len(w := word_numbers(r["text"], _Numbers())) >= least_words]
        if items:
            found = found.union(search(encoded, items, space, cosine, same, reworded, answer_words, key))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without a key stay."""
    leaks = materialize(find_leaks(docs, benchmark, key=key, text=text).select(key).distinct(), "leaks")
    return docs.join(leaks, key, "left_anti").select(docs.columns)


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items, and which."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
