"""Session-level helpers: where durable scratch data lives."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Where a local session without a checkpoint folder keeps its private work folder.
LOCAL_WORK_CONF = "sparktally.local.workDir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for staging, materialised tables and job state.

    The folder is read from ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh private folder (remembered in the
    session); a cluster session must name a shared folder, because executors
    and restarts need to see it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_WORK_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for its state"
            )
        root = tempfile.mkdtemp(prefix="sparktally-")
        spark.conf.set(LOCAL_WORK_CONF, root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the work root for one run of ``name``."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df, name: str = "materialized"):
    """Compute ``df`` once into a Parquet table in the shared work folder and read it back.

    Later jobs (size checks, iterations, candidate fits) read the stored rows
    instead of recomputing the plan that produced them; the written table also
    cuts the lineage, so a lost executor costs a re-read, not a recomputation.
    Writing Parquet computes the plan once, where a reliable RDD checkpoint of
    an uncached plan computes it twice.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query as soon as the query has ended.

    Otherwise they stay until the driver collects its garbage, and a job that stores
    many intermediate tables holds the shuffles of all of them at once. Meant for
    steps that store what they compute; a query that is run twice shuffles twice.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def spread(df):
    """Round-robin ``df`` over the session's cores when its scan yields fewer partitions.

    A large input already arrives in many splits and is left alone; a small
    file stored as one block would otherwise run all per-row work (tokenising,
    parsing) in a single task. The check only plans the scan; it runs no job.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) keep the scan as it is.
        return df
    return df.repartition(cores) if parts < cores else df
