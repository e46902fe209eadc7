"""Approximate nearest neighbours by balanced posting lists with replicated boundary vectors."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table


def _unit(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of very small and very large numbers in range
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def balanced_centroids(sample: np.ndarray, lists: int, seed: int = 1) -> np.ndarray:
    """Directions of about ``lists`` equal parts of the sample: parts are halved across their two-means direction."""
    rng, todo, done = np.random.default_rng(seed), [(sample, lists)], []
    while todo:
        part, n = todo.pop()
        if n <= 1 or len(part) < 4:
            done.append(part.mean(axis=0))
            continue
        pair = part[rng.choice(len(part), 2, replace=False)]
        for _ in range(8):
            side = part @ (pair[1] - pair[0])
            upper = side > np.median(side)
            if not upper.any():
                break
            pair = np.stack([part[~upper].mean(axis=0), part[upper].mean(axis=0)])
        order = np.argsort(part @ (pair[1] - pair[0]), kind="stable")
        cut = len(part) * (n // 2) // n
        todo += [(part[order[:cut]], n // 2), (part[order[cut:]], n - n // 2)]
    return _unit(np.array(done) + 1e-12).astype(np.float32)


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, each linked to its nearest ones, searched best-first from fixed entry points."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, degree: int = 16, entries: int = 32) -> CentroidGraph:
        n, links = len(centroids), []
        for at in range(0, n, 1024):
            part = centroids[at : at + 1024]
            away = np.square(centroids).sum(axis=1) - 2 * part @ centroids.T
            links.append(np.argsort(away, axis=1, kind="stable")[:, : degree + 1])
        return cls(centroids, np.vstack(links), np.linspace(0, n - 1, min(n, entries)).astype(int))

    def nearest(self, x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(centroid numbers, distances) of about the ``width`` nearest to each row, nearest first."""
        width = min(width, len(self.centroids))
        own = np.square(x).sum(axis=1)[:, None]
        away = lambda c: np.sqrt(np.maximum(own + np.square(self.centroids).sum(axis=1)[c] - 2 * np.einsum("nkd,nd->nk", self.centroids[c], x), 0))
        beam = np.broadcast_to(self.entries, (len(x), len(self.entries)))
        found = away(beam)
        while True:
            more = self.links[beam[:, : max(4, width // 2)]].reshape(len(x), -1)
            both = np.sort(np.hstack([beam, more]), axis=1)
            far = away(both)
            far[:, 1:][both[:, 1:] == both[:, :-1]] = np.inf  # a centroid counts once
            order = np.argsort(far, axis=1, kind="stable")[:, : max(width, beam.shape[1] if len(self.centroids) > beam.shape[1] else width)]
            now, reached = np.take_along_axis(both, order, 1), np.take_along_axis(far, order, 1)
            if found.shape == reached.shape and np.allclose(found, reached, equal_nan=True):
                return now[:, :width], reached[:, :width]
            beam, found = now, reached


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zeros."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


@dataclass(frozen=True)
class Index:
    """How vectors are filed and searched: the graph, and how far from the nearest centroid each may reach."""

    graph: CentroidGraph
    replicas: int
    file_ratio: float
    width: int
    search_ratio: float

    def lists(self, x: np.ndarray, searching: bool) -> list[list[int]]:
        """Per unit vector, the lists that it is filed in or searches: the nearest, and others about as near."""
        width, ratio = (self.width, self.search_ratio) if searching else (self.replicas, self.file_ratio)
        numbers, away = self.graph.nearest(x.astype(np.float32), width)
        return [row[near].tolist() for row, near in zip(numbers, away <= ratio * away[:, :1] + 1e-6)]


def fit_index(sample: np.ndarray, lists: int, k: int = 5, replicas: int = 4, file_ratio: float = 1.1, recall: float = 0.98, seed: int = 1) -> Index:
    """Fit centroids on the sample, then search as far as ``recall`` of its own nearest neighbours ask for.

    For 200 of its rows, each true neighbour's best list has a rank and a
    distance ratio; their quantiles set how many lists a search may open.
    """
    graph = CentroidGraph.of(balanced_centroids(sample, lists, seed))
    filed = Index(graph, replicas, file_ratio, 0, 0.0)
    homes = [h for at in range(0, len(sample), 256) for h in filed.lists(sample[at : at + 256], False)]
    ranks, ratios = [0], [1.0]
    for i in np.random.default_rng(seed).permutation(len(sample))[:200]:
        away = np.sqrt(np.maximum(2 - 2 * graph.centroids @ sample[i], 0))
        order = np.argsort(np.argsort(away, kind="stable"))
        likeness = sample @ sample[i]
        for j in np.argsort(-likeness, kind="stable")[: k + 1]:
            best = min(homes[j], key=order.__getitem__)
            ranks.append(int(order[best]))
            ratios.append(float(away[best] / max(away.min(), 1e-6)))
    return Index(graph, replicas, file_ratio, int(np.quantile(ranks, recall)) + 1, float(np.quantile(ratios, recall)))


def _filed(vectors: DataFrame, index: Index, searching: bool) -> DataFrame:
    """(rep, embedding, list): a row for each list that a vector is filed in or searches."""
    @F.pandas_udf("array<long>")
    def chosen(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([n for at in range(0, len(batch), 256) for n in index.lists(_unit(np.stack(batch.iloc[at : at + 256])), searching)])

    return vectors.select("rep", "embedding", F.explode(chosen("embedding")).alias("list"))


def _refined(filed: DataFrame, searching: DataFrame, most: int, k: int, list_rows: int, sample_rows: int, task_rows: int = 20_000) -> tuple[DataFrame, DataFrame]:
    """File and search the rows of every list anew by an index of its own, of up to ``most`` smaller lists.

    A list's index is fitted in one task, on about ``sample_rows`` of its rows;
    it then travels to that list's rows, ``task_rows`` at a time.
    """
    filed = materialize(filed, "lists")
    sizes = filed.groupBy("list").agg(F.count(F.lit(1)).alias("size"))
    share = F.pmod(F.xxhash64("rep"), F.lit(1 << 30)) / (1 << 30)
    sample = filed.join(sizes, "list").where(share * F.col("size") < sample_rows)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        lists = int(np.clip(rows["size"].iat[0] // list_rows, 1, most))
        index = fit_index(_unit(np.stack(rows["embedding"])), lists, k)
        return pd.DataFrame({"list": rows["list"].iloc[:1], "index": [pickle.dumps(index)]})

    indexes = materialize(sample.groupBy("list").applyInPandas(fit, "list long, index binary"), "indexes")

    def deal(rows: DataFrame, search: bool) -> DataFrame:
        def choose(there: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
            if not len(there) or not len(own):
                return there[["rep", "embedding", "list"]].iloc[:0].assign(inner=[])
            index = pickle.loads(own["index"].iat[0])
            inner = [n for at in range(0, len(there), 256) for n in index.lists(_unit(np.stack(there["embedding"].iloc[at : at + 256])), search)]
            return there[["rep", "embedding", "list"]].assign(inner=inner)

        rows, parts = _split(rows, "part", task_rows)
        own = indexes.join(parts, "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        schema = f"rep {rows.schema['rep'].dataType.simpleString()}, embedding {rows.schema['embedding'].dataType.simpleString()}, list long, inner array<long>"
        dealt = rows.groupBy("list", "part").cogroup(own.groupBy("list", "part")).applyInPandas(choose, schema)
        return dealt.withColumn("inner", F.explode("inner")).select("rep", "embedding", (F.col("list") * most + F.col("inner")).alias("list"))

    return deal(filed, False), deal(searching, True)


def _split(rows: DataFrame, name: str, most: int) -> tuple[DataFrame, DataFrame]:
    """Deal each list's rows into parts of about ``most`` rows: (rows with ``name``, parts per list)."""
    parts = rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias(f"{name}s"))
    return rows.join(parts, "list").withColumn(name, F.pmod(F.xxhash64("rep"), F.col(f"{name}s")).cast("int")).drop(f"{name}s"), parts


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, list_rows: int = 1000, sample_rows: int = 20_000, cell_rows: int = 4000,
    key: str = "vec_id", embedding: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors found nearest to each query by cosine, itself left out.

    ``queries`` holds keys of ``vectors``. Equal vectors are filed once, with
    their k + 1 smallest keys: no answer needs more of them. The index is fitted
    on ``sample_rows`` distinct vectors in a hash order and holds every vector.
    Lists that come out longer than a few times ``list_rows`` get an index of
    their own, level by level, so that lists stay as short in larger tables;
    they are cut into cells of about ``cell_rows`` by ``cell_rows``, so that no task
    meets a whole list. Ties go to the smaller key. Vectors that are null, all
    zeros, or have a null or non-finite component take no part, and neither do
    those whose length isn't the most common one. Repeated keys with one vector
    count once.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(embedding).alias("embedding")).where(F.col("id").isNotNull() & usable(F.col("embedding")))
    length = F.broadcast(rows.agg(F.mode(F.size("embedding"), True).alias("_length")))
    rows = rows.join(length, F.size("embedding") == F.col("_length")).drop("_length")
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("id"))
    firsts = rows.withColumn("_place", place).where(F.col("_place") <= k + 1).groupBy("embedding")
    distinct = materialize(firsts.agg(F.min("id").alias("rep"), F.array_sort(F.collect_set("id")).alias("ids")), "distinct_vectors")
    asked = rows.join(queries.select(F.col(key).alias("id")).distinct(), "id").join(distinct.select("embedding", "rep"), "embedding")
    asked = materialize(asked.select(F.col("id").alias("query_id"), "rep").distinct(), "queries")
    n = distinct.count()
    if not n:
        return asked.select("query_id", F.lit(0).alias("rank"), F.col("query_id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    sample = distinct.select("embedding").orderBy(F.xxhash64("rep"), "rep").limit(sample_rows).toPandas()["embedding"]
    most = sample_rows // 8
    lists = max(1, min(n // list_rows, most))
    index = fit_index(_unit(np.stack(sample)), lists, k)
    filed, searching = _filed(distinct, index, False), _filed(distinct.join(asked.select("rep").distinct(), "rep"), index, True)
    while n > 4 * list_rows * lists:
        filed, searching = _refined(filed, searching, most, k, list_rows, sample_rows)
        lists *= most

    filed, parts = _split(filed, "part", cell_rows)
    searching, rounds = _split(searching, "round", cell_rows)
    filed = filed.join(rounds, "list").withColumn("round", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)))
    searching = searching.join(parts, "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def compare(wanted: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(wanted) or not len(there):
            return pd.DataFrame({"rep": [], "found": [], "score": []})
        a, b = (np.stack(t).astype(np.float64) for t in (wanted["vector"], there["embedding"]))
        ids, out, unit = there["rep"].to_numpy(), [], _unit(b)
        sizes = np.sqrt(np.einsum("ij,ij->i", b, b))
        for i, likeness in enumerate(_unit(a) @ unit.T):
            least = np.partition(likeness, -(k + 1))[-(k + 1)] if len(b) > k + 1 else -2.0
            near = np.flatnonzero(likeness >= least - 1e-12)  # with all that tie for the last place
            score = (b[near] * a[i]).sum(axis=1) / (sizes[near] * np.sqrt((a[i] * a[i]).sum()))
            best = np.lexsort((ids[near], -score))[: k + 1]
            out.append(pd.DataFrame({"rep": wanted["ask"].iat[i], "found": ids[near][best], "score": score[best]}))
        return pd.concat(out)

    cell = ["list", "part", "round"]
    kind = distinct.schema["rep"].dataType.simpleString()
    wanted = searching.select(F.col("rep").alias("ask"), F.col("embedding").alias("vector"), *[F.col(c).alias(f"_{c}") for c in cell])
    found = wanted.groupBy(*[f"_{c}" for c in cell]).cogroup(filed.select("rep", "embedding", *cell).groupBy(*cell))
    found = found.applyInPandas(compare, f"rep {kind}, found {kind}, score double").groupBy("rep", "found").agg(F.max("score").alias("score"))
    by_rep = Window.partitionBy("rep").orderBy(F.desc("score"), "found")
    best = found.withColumn("_place", F.row_number().over(by_rep)).where(F.col("_place") <= k + 1)
    named = best.join(distinct.select(F.col("rep").alias("found"), "ids"), "found").select("rep", "score", F.explode("ids").alias("vec_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    answers = asked.join(named, "rep").where(F.col("query_id") != F.col("vec_id")).withColumn("rank", rank)
    return answers.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
