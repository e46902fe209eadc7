"""Whitening of vectors by shifted Cholesky QR: distributed Gram passes, small factors on the driver."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

PASSES = 3
NEGLIGIBLE = 1e-10  # of the largest standard deviation: a component below it has no variance


@dataclass(frozen=True)
class Whitening:
    """``axes`` maps centred vectors to components of variance 1, by falling share of variance (``explained``)."""

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def _centred(vectors: pd.Series, rows: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean; the mean's whole part goes first, so that large offsets cost no digits."""
    whole = sums // rows
    return (np.stack(vectors.to_numpy()) - whole).astype(np.float64) - (sums - whole * rows) / rows


def _solved(centred: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """Rows times the inverse of each triangular factor in turn."""
    for factor in factors:
        centred = np.linalg.solve(factor.T, centred.T).T
    return centred


def _gram(vectors: DataFrame, rows: int, sums: np.ndarray, factors: list[np.ndarray], axes: np.ndarray | None = None) -> np.ndarray:
    """The sum of all rows' outer products after centring, solving and mapping; tasks add their own rows up first."""
    width = len(sums) if axes is None else axes.shape[1]
    i, j = np.triu_indices(width)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                part = _solved(_centred(batch["v"], rows, sums), factors)
                part = part if axes is None else part @ axes
                total += part.T @ part
        yield pd.DataFrame({"i": i, "j": j, "x": total[i, j]})

    parts = vectors.mapInPandas(run, "i int, j int, x double").groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
    gram = np.zeros((width, width))
    gram[parts["i"], parts["j"]] = gram[parts["j"], parts["i"]] = parts["x"]
    return gram


def _sums(vectors: DataFrame, width: int, kind: str) -> tuple[int, np.ndarray]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"i": np.arange(width), "n": len(batch), "x": np.stack(batch["v"].to_numpy()).sum(axis=0)})

    parts = vectors.mapInPandas(run, f"i int, n long, x {kind}").groupBy("i").agg(F.sum("n").alias("n"), F.sum("x").alias("x")).orderBy("i").toPandas()
    return int(parts["n"][0]), parts["x"].to_numpy()


def usable(vector: Column) -> Column:
    """True for vectors that are there, have entries, and hold only finite numbers."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def fit_whitening(vectors: DataFrame, vector: str, components: int = 16) -> Whitening | None:
    """Fit on every distinct usable vector, once each; None without vectors.

    Each pass sums the Gram matrix of the centred rows after solving them by the
    factors found so far, and its Cholesky factor joins them. The first matrix
    is shifted, so dependent dimensions don't stop it; after ``PASSES`` the rows
    are orthogonal to rounding, and the singular vectors of the composed factor
    are the components. Only matrices of dimensions squared reach the driver.

    Components without variance are left out, so there may be fewer than asked
    for. Vectors with another length than most take no part. Whole numbers are
    summed exactly.
    """
    listed = materialize(vectors.where(usable(F.col(vector))).select(F.col(vector).alias("v")).distinct(), "whitening_rows")
    widths = listed.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return None
    width = widths["width"]
    listed = listed.where(F.size("v") == width)
    whole = listed.schema["v"].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    rows, sums = _sums(listed, width, "long" if whole else "double")
    factors: list[np.ndarray] = []
    for last in [False] * (PASSES - 1) + [True]:
        gram = _gram(listed, rows, sums, factors)
        norm = np.linalg.norm(gram, 2)
        if norm == 0:
            return Whitening(rows, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
        if last:
            # A symmetric root also exists where a dimension depends on others.
            values, basis = np.linalg.eigh(gram)
            root = np.sqrt(np.maximum(values, 0))[:, None] * basis.T
        else:
            shift = 11 * width * (rows + width + 1) * np.finfo(float).eps / 2 * norm
            factors.append(np.linalg.cholesky(gram + min(shift, 1e-3 * norm) * np.eye(width)).T)
    composed = root
    for factor in reversed(factors):
        composed = composed @ factor
    _, deviations, basis = np.linalg.svd(composed)
    kept = min(components, int((deviations > NEGLIGIBLE * deviations[0]).sum()))
    axes = basis[:kept].T * (np.sqrt(rows) / deviations[:kept])
    error = np.abs(_gram(listed, rows, sums, [], axes) / rows - np.eye(kept)).max()
    return Whitening(rows, sums, axes, (deviations**2 / np.sum(deviations**2))[:kept], float(error))


def whiten(table: DataFrame, model: Whitening, vector: str, name: str = "whitened") -> DataFrame:
    """``table`` with ``name``, the row's components (array of double); null for unusable vectors and those of another length."""
    rows, sums, axes = model.rows, model.sums, model.axes

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        there = vectors.notna()
        found = iter(_centred(vectors[there], rows, sums) @ axes if there.any() else ())
        return pd.Series([next(found) if t else None for t in there], dtype=object)

    fits = usable(F.col(vector)) & (F.size(vector) == len(sums))
    return table.withColumn(name, project(F.when(fits, F.col(vector))))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 16 whitened components of every embedding, rounded down to 64ths first, with the fit's own error."""
    table = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding").where(usable(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + F.lit(1_000_000).cast("long"))
    table = table.select("vec_id", steps.alias("x"))
    model = fit_whitening(table, "x")
    if model is None:
        nothing = Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
        table, model = table.limit(0), nothing
    n = F.lit(model.rows).cast("long")
    sums, explained = F.lit(model.sums.astype(np.int64).tolist()).cast("array<long>"), F.lit(model.explained.tolist()).cast("array<double>")
    # Sums of squares that no long can hold are null.
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    return whiten(table, model, "x").where("whitened is not null").select(
        "vec_id", n.alias("n"), deviation.alias("deviation"), F.posexplode("whitened").alias("i", "whitened")
    ).select(
        "vec_id", (F.col("i") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(explained, F.col("i")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
