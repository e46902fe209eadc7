"""Sharding by a weighted hash tree: rows descend regions, racks and shards by weighted hash draws."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .numbering import number_by_bucket, number_within

Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

#: 24 shards of equal weight: two regions of three racks of four shards.
TREE: Tree = {f"region{r}": {f"rack{k}": {r * 12 + k * 4 + s: 1.0 for s in range(4)} for k in range(3)} for r in range(2)}


def grown(tree: Tree, region: str, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, numbered next, that stands in a region of its own."""
    shards = [s for racks in tree.values() for rack in racks.values() for s in rack]
    if region in tree:
        raise ValueError(f"region {region!r} is there already; a new shard needs a region of its own")
    return {**tree, region: {"rack0": {max(shards) + 1: weight}}}


def _draw(key: Column, node: Column, weight: Column) -> Column:
    """An exponential waiting time with rate ``weight``, fixed by the key and the node: the shortest wins."""
    bits = F.xxhash64(key, node).bitwiseAND(F.lit((1 << 52) - 1))
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 52))) / weight


def with_shard(rows: DataFrame, name: str, tree: Tree = TREE, key: str = "doc_id") -> DataFrame:
    """Add the shard (int) of each row's key: draw a region, a rack in it, then a shard in that.

    A child is drawn with probability weight / sum of weights, and its draw
    depends on nothing but the key, its name and its own weight. If a weight
    changes, rows move only into or out of the subtrees that hold the change;
    a new region takes rows into itself and moves none between older shards.
    """
    children: dict[str, dict[str, float]] = {"": {}}
    for region, racks in tree.items():
        weights = {f"/{region}/{rack}": sum(shards.values()) for rack, shards in racks.items()}
        children[""][f"/{region}"] = sum(weights.values())
        children[f"/{region}"] = weights
        children |= {f"/{region}/{rack}": {f"/{region}/{rack}/{s}": w for s, w in shards.items()} for rack, shards in racks.items()}
    if not any(children[""].values()):
        raise ValueError("the tree holds no shard with a weight above zero")
    below = F.create_map(*[
        part for node, nodes in children.items() if any(nodes.values())
        for part in (F.lit(node), F.array(*[F.struct(F.lit(n).alias("node"), F.lit(float(w)).alias("weight")) for n, w in nodes.items() if w > 0]))
    ])
    node = F.lit("")
    for _ in ("region", "rack", "shard"):
        draws = F.transform(F.element_at(below, node), lambda c: F.struct(_draw(F.col(key), c["node"], c["weight"]).alias("draw"), c["node"].alias("node")))
        node = F.array_min(draws)["node"]
    return rows.withColumn(name, F.substring_index(node, "/", -1).cast("int"))


def assign_shards(docs: DataFrame, tree: Tree = TREE, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless place in its shard from 0.

    Rows with a null key are keyed as one value and stay together; repeated rows
    share a shard and get slots of their own. Existing columns named ``shard``
    or ``slot`` are replaced. No column but the key decides the shard.
    """
    placed = with_shard(docs.drop("shard", "slot"), "shard", tree, key)
    return number_within(placed, "shard", [F.col(key)], [F.col(key)], "slot")


def assign_shards_in_order(stored: DataFrame, tree: Tree = TREE, key: str = "doc_id", block_rows: int = 16384) -> DataFrame:
    """Like :func:`assign_shards`, but each shard's slots follow the order in which ``stored`` was written.

    ``stored`` must be read from Parquet files that Spark wrote: their names and
    the rows' places in them give the order, so a mix of sources that was sorted
    before it was stored is found again in every shard. Tasks number
    ``block_rows`` neighbouring rows at a time.
    """
    columns = [c for c in stored.columns if c not in ("shard", "slot")]
    file, row = F.col("file"), F.col("row_index")
    # The input travels in one column, so no name of its own can clash.
    located = stored.select(F.struct(*stored.columns).alias("kept"), F.col(key).alias("key"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row_index"))
    # part-100000 comes after part-99999: the longer number is the higher one.
    block = F.struct(F.length(F.substring_index(file, "-", 2)).alias("digits"), file.alias("file"), F.floor(row / block_rows).alias("block"))
    numbered = number_by_bucket(with_shard(located, "shard", tree, "key"), "shard", block, [row], "slot")
    return numbered.select(*[F.col("kept")[c].alias(c) for c in columns], "shard", "slot")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document goes among 24 shards, its size and checksum, and its shard once there are 25."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    both = with_shard(assign_shards(docs), "grown_shard", grown(TREE, "region2"))
    return both.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
