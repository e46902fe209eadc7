"""Plain-text files as tables: parallel loading and listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .versioned import VersionedTable


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority), as file metadata reports it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toString()).rstrip("/")


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path, line): every line of every file under ``folder``, path relative to it.

    Files are split across tasks by size. Line feed, carriage return and CR LF
    all end a line.
    """
    base = qualified(spark, folder) + "/"
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    # File metadata gives paths percent-encoded; a plus sign stands for itself there.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    relative = F.when(path.startswith(base), F.substr(path, F.lit(len(base) + 1))).otherwise(path)
    return lines.select(relative.alias("file_path"), F.col("value").alias("line"))


def ingest_text_files(spark: SparkSession, folder: str, table_root: str) -> DataFrame:
    """Load all files of ``folder`` into the table at ``table_root``, replacing its contents.

    Each run commits a new version of the table; readers of the table see the
    whole previous contents or the whole new ones.
    """
    table = VersionedTable(spark, table_root)
    table.commit({"table": read_text_files(spark, folder)}, note=f"loaded {folder}")
    return table.read("table")


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, length, modified): the data files of a dataset folder, without reading their contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "length", F.col("modificationTime").alias("modified"))
