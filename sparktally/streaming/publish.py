"""Publishing streaming results to tables that survive restarts.

Aggregations run in update (or complete) mode with their state in the query's
checkpoint. Each micro-batch's changed rows are appended to a changelog table,
partitioned by batch id; a reader takes the newest row per key. If a batch is
replayed after a failure it appends identical rows under the same batch id, so
the published result neither loses nor double counts anything.

Every ``compact_every`` batches the newest row per key is committed as a
snapshot (a versioned table under ``_snapshots``); readers then combine the
latest snapshot with the changelog partitions after it, so reading stays
proportional to the keys plus recent changes rather than to all changes ever
made. Older partitions are left in place, never deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.sinks import path_exists
from ..sources.versioned import VersionedTable

COMPACT_EVERY = 100


def _snapshots(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, f"{path}/_snapshots")


def latest_per_key(spark: SparkSession, path: str, key: Sequence[str], schema: str) -> DataFrame:
    """Newest published row per key; an empty table before the first batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).drop("batch_id")
    log = spark.read.parquet(path)
    snapshots = _snapshots(spark, path)
    head = snapshots.latest()
    if head is not None:
        upto = int(head.note)
        snap = snapshots.read("table").withColumn("batch_id", F.lit(upto).cast(log.schema["batch_id"].dataType))
        log = snap.unionByName(log.where(F.col("batch_id") > upto))
    others = [c for c in log.columns if c not in key and c != "batch_id"]
    best = F.max_by(F.struct(*others), F.col("batch_id")).alias("_r")
    return log.groupBy(*key).agg(best).select(*key, "_r.*")


def changelog_writer(
    path: str, key: Sequence[str], schema: str, compact_every: int = COMPACT_EVERY
) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(
            "batch_id"
        ).parquet(path)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            current = latest_per_key(spark, path, key, schema)
            _snapshots(spark, path).commit({"table": current}, note=str(batch_id))

    return write


def latest_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of the newest published batch (for results republished whole, like a board).

    A batch that a restart published again adds equal rows, which count once.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).drop("batch_id")
    log = spark.read.parquet(path)
    newest = log.agg(F.max("batch_id").alias("_newest")).first()["_newest"]
    # Partition pruning reads only the newest batch's folder.
    return log.where(F.col("batch_id") == newest).drop("batch_id").distinct()


def board_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(board: DataFrame, batch_id: int) -> None:
        board.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(
            "batch_id"
        ).parquet(path)

    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its source, re-raising its failure if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def read_stream(
    spark: SparkSession, source: str, schema: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)
