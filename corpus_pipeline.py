"""From raw documents to training shards: filter, de-duplicate, decontaminate, mix and shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktally.llm.decontamination import without_leaks
from sparktally.llm.mixing import in_mixed_order
from sparktally.llm.quality import keep_good
from sparktally.llm.sharding import assign_shards_in_order
from sparktally.llm.simhash import keep_one_of_each
from sparktally.session import materialize
from sparktally.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in an order that mixes their sources by weight."""
    return in_mixed_order(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's shard and its slot there; slots keep the stored order, so every shard is mixed by weight."""
    return assign_shards_in_order(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's rows are stored before the next one reads them."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline_{name}")
    return STAGES[-1][1](spark, docs, data_dir)
