"""Writers for tab-separated text and staged tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def tsv_line(cols: Sequence[Column | str]) -> Column:
    """Fields joined by tabs; NULL becomes the empty string so later fields keep their place."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws("\t", *parts).alias("value")


def write_tsv(df: DataFrame, cols: Sequence[Column | str], path: str, single_file: bool = False) -> None:
    """Write ``col1<TAB>col2...`` lines as text part files; fail if ``path`` exists.

    Part files follow the DataFrame's partition order, so a sorted DataFrame
    yields a totally ordered output when its part files are read in name order.
    ``single_file`` concatenates the partitions, in order, into one part file
    (one writing task: for outputs that must be a single file).
    """
    lines = df.select(tsv_line(cols))
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path)


def write_lines(df: DataFrame, line: Column | str, path: str) -> None:
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode("errorifexists").text(path)
