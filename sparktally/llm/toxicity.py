"""Toxicity by a classifier chain: linear models for categories, each fed the probabilities of those before it."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .labelled import bounded_sample, is_held_out

WORD = re.compile(r"\w+")

def traits(text: str | None) -> set[str]:
    """What the models see of a text: its distinct words, and the first 5 and 7 letters of longer ones."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:5] + "*" for w in words if len(w) > 5} | {w[:7] + "*" for w in words if len(w) > 7}


@dataclass(frozen=True)
class Chain:
    """Per category, in order: an offset, weights of traits, and weights of the earlier categories' probabilities."""

    categories: tuple[str, ...]
    offsets: np.ndarray
    weights: Mapping[str, np.ndarray]
    links: np.ndarray

    def probabilities(self, text: str | None) -> np.ndarray:
        known = [w for w in map(self.weights.get, traits(text)) if w is not None]
        sums = self.offsets + (np.sum(known, axis=0) if known else 0.0)
        out = np.zeros(len(sums))
        for i in range(len(sums)):
            out[i] = 1 / (1 + np.exp(-np.clip(sums[i] + self.links[i] @ out, -30, 30)))
        return out


def _telling(rows: Sequence[np.ndarray], y: np.ndarray, n_traits: int, least_z: float, most: int) -> np.ndarray:
    """The traits whose share among label 1 differs from that among label 0 by more than chance explains."""
    seen = [np.bincount(np.concatenate([r for r, label in zip(rows, y) if label == v] or [np.zeros(0, int)]), minlength=n_traits) for v in (0, 1)]
    n0, n1 = max(1, int((y == 0).sum())), max(1, int((y == 1).sum()))
    share = (seen[0] + seen[1] + 1) / (n0 + n1 + 2)
    z = np.abs(seen[1] / n1 - seen[0] / n0) / np.sqrt(share * (1 - share) * (1 / n0 + 1 / n1))
    z[seen[0] + seen[1] < 5] = 0
    best = np.argsort(-z, kind="stable")[:most]
    return np.sort(best[z[best] >= least_z])


def _fit_linear(rows: Sequence[np.ndarray], extra: np.ndarray, y: np.ndarray, n_traits: int, ridge: float = 1.0, steps: int = 150):
    """Ridge logistic regression by accelerated gradient steps: (trait numbers, their weights, extra weights, offset)."""
    chosen = _telling(rows, y, n_traits, 4.5, 1500)
    x = np.zeros((len(rows), len(chosen) + extra.shape[1] + 1), np.float32)
    for i, r in enumerate(rows):
        at = np.searchsorted(chosen, r)
        hit = at < len(chosen)
        hit[hit] = chosen[at[hit]] == r[hit]
        x[i, at[hit]] = 1
    x[:, len(chosen) : -1], x[:, -1] = extra, 1
    pull = np.full(x.shape[1], ridge, np.float32)
    pull[-1] = 0
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the largest curvature, by power iteration
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v) or 1
    rate = 1 / (0.25 * float(np.linalg.norm(x @ v)) ** 2 + ridge)
    beta = last = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        ahead = beta + k / (k + 3) * (beta - last)
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        last, beta = beta, ahead - rate * (x.T @ (p - y) + pull * ahead)
    return chosen, beta[: len(chosen)], beta[len(chosen) : -1], float(beta[-1])


def _numbered(texts: Sequence[str]) -> tuple[list[np.ndarray], dict[str, int]]:
    """Each text's traits as sorted numbers, and the numbers of all traits."""
    numbers: dict[str, int] = {}
    return [np.unique(np.array([numbers.setdefault(t, len(numbers)) for t in sorted(traits(x))], dtype=int)) for x in texts], numbers


def kinds(texts: Sequence[str], labels: Sequence[int], many: int = 2, steps: int = 20) -> dict[str, list[int]]:
    """Divide the rows with label 1 into ``many`` kinds by what sets them apart from the others: a 0/1 label for each kind.

    Rows are clustered by the direction of their telling traits (spherical
    k-means); each first centre is the row farthest from those before it. Rows
    without such traits belong to no kind.
    """
    rows, numbers = _numbered(texts)
    y = np.asarray(labels)
    toxic, found = np.flatnonzero(y == 1), {f"kind_{i + 1}": [0] * len(texts) for i in range(many)}
    if not 0 < len(toxic) < len(y):
        return found
    chosen = _telling(rows, y, len(numbers), 4.5, 300)
    x = np.array([np.isin(chosen, r) for r in rows], float).reshape(len(rows), len(chosen))
    x = x[toxic][:, x[toxic].mean(axis=0) > x[y == 0].mean(axis=0)]
    told = x.any(axis=1)
    toxic, x = toxic[told], x[told] / np.linalg.norm(x[told], axis=1, keepdims=True)
    if len(toxic) < many:
        return found
    centres = [x[int(np.argmax(x @ x.sum(axis=0)))]]
    while len(centres) < many:
        centres.append(x[int(np.argmin((x @ np.array(centres).T).max(axis=1)))])
    for _ in range(steps):
        own = np.argmax(x @ np.array(centres).T, axis=1)
        centres = [(c := x[own == i].sum(axis=0)) / (np.linalg.norm(c) or 1) for i in range(many)]
    for row, kind in zip(toxic.tolist(), own.tolist()):
        found[f"kind_{kind + 1}"][row] = 1
    return found


def fit_chain(texts: Sequence[str], labels: Mapping[str, Sequence[int]], folds: int = 3) -> Chain:
    """Fit one model per category, in the order of ``labels``.

    A later model is trained with earlier probabilities that came from models
    which had not seen the row (out of fold), as it will meet such ones when it
    scores new texts. Without rows of both classes a category is never predicted.
    """
    rows, numbers = _numbered(texts)
    m, n = len(labels), len(rows)
    fold, earlier = np.arange(n) % folds, np.zeros((n, 0), np.float32)
    offsets, links, table = np.full(m, -30.0), np.zeros((m, m)), np.zeros((len(numbers), m))
    for i, y in enumerate(np.asarray(v, np.float32) for v in labels.values()):
        unseen = np.zeros((n, 1), np.float32)
        if 0 < y.sum() < n:
            chosen, weights, link, offsets[i] = _fit_linear(rows, earlier, y, len(numbers))
            table[chosen, i], links[i, :i] = weights, link
            for k in range(folds if i + 1 < m else 0):
                own, rest = np.flatnonzero(fold == k), np.flatnonzero(fold != k)
                c, w, e, b = _fit_linear([rows[j] for j in rest], earlier[rest], y[rest], len(numbers))
                full = np.zeros(len(numbers))
                full[c] = w
                for j in own:
                    unseen[j] = 1 / (1 + np.exp(-np.clip(full[rows[j]].sum() + earlier[j] @ e + b, -30, 30)))
        earlier = np.hstack([earlier, unseen])
    used = np.flatnonzero(np.abs(table).sum(axis=1))
    names = {v: k for k, v in numbers.items()}
    return Chain(tuple(labels), offsets, {names[j]: table[j] for j in used.tolist()}, links)


def fit_documents(docs: DataFrame, labels: DataFrame, rows: int = 3000, total_bytes: int = 12 << 20) -> Chain:
    """Fit on a bounded sample of the labelled documents: kinds of toxic text found in the sample, then ``toxic`` as labelled."""
    sample = bounded_sample(docs, labels.where(~is_held_out()), "toxic", rows, total_bytes)
    texts, toxic = [t for t, _ in sample], [y for _, y in sample]
    return fit_chain(texts, kinds(texts, toxic) | {"toxic": toxic})


def score_toxicity(docs: DataFrame, chain: Chain, text: str = "text") -> DataFrame:
    """Add a column per category with its probability; columns of these names are replaced. Null texts score as empty ones."""
    fields = ", ".join(f"`{c}` double" for c in chain.categories)

    @F.pandas_udf(fields)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([chain.probabilities(t) for t in texts], columns=list(chain.categories), dtype=float)

    scores = docs.select(F.struct(*docs.columns).alias("kept"), scored(F.col(text)).alias("scores"))
    kept = [F.col("kept")[c].alias(c) for c in docs.columns if c not in chain.categories]
    return scores.select(*kept, *[F.col("scores")[c].alias(c) for c in chain.categories])


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """The documents that the chain finds toxic, with the probability of every category."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    chain = fit_documents(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, chain).drop("text").where(F.col("toxic") >= threshold)
