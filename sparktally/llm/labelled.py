"""Labelled documents for training: which rows may teach, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the keys that never teach a model."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _labelled_sizes(docs: DataFrame, labels: DataFrame, label: str, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    classed = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).distinct()
    return classed, docs.where(F.length(text) > 0).select(F.col(key).alias("key"), F.octet_length(text).alias("bytes")).join(classed, "key")


def class_sizes(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text") -> dict[int, int]:
    """How many labelled rows with a text each class has."""
    sizes = _labelled_sizes(docs, labels, label, key, text)[1].groupBy("label").count().collect()
    return {0: 0, 1: 0} | {r["label"]: r["count"] for r in sizes}


def bounded_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, total_bytes: int, key: str = "doc_id", text: str = "text") -> list[tuple[str, int]]:
    """(text, label) of at most ``rows`` labelled rows of either class, ``total_bytes`` of text in all per class.

    Rows are taken whole, in a hash order of their key; each task keeps its own
    first ``rows``. Sizes are compared first, so only the texts that fit reach
    the driver.
    """
    classed, sized = _labelled_sizes(docs, labels, label, key, text)
    chosen = []
    for value in (0, 1):
        left = total_bytes
        for r in sized.where(F.col("label") == value).orderBy(F.xxhash64("key"), "key").limit(rows).collect():
            if r["bytes"] <= left:
                left -= r["bytes"]
                chosen.append(r["key"])
    if not chosen:
        return []
    picked = docs.where(F.col(key).isin(chosen)).select(F.col(key).alias("key"), F.col(text).alias("text")).join(classed, "key")
    return [(r["text"], r["label"]) for r in picked.orderBy(F.xxhash64("key"), "key", "text").collect()]
