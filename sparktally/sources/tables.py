"""Schemas of the six inputs and readers for them as Parquet tables or raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_LINES = "line_id BIGINT, file_path STRING, line_no BIGINT, line STRING"
TALLY_LINES = "line_id BIGINT, file_path STRING, line STRING"
EMPLOYEE_FIELDS = ["emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date", "dept_no"]
EMPLOYEES = ", ".join(f"{c} STRING" for c in EMPLOYEE_FIELDS)
DEPARTMENTS = "dept_no STRING, dept_name STRING, line_no BIGINT"
MOVIE_LINES = "line_id BIGINT, file_path STRING, line_no BIGINT, line STRING"
RATINGS = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, loaded_at TIMESTAMP"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_source_path(path: str) -> str:
    """Address a table for the file stream source.

    The file stream source watches a folder or a glob. A table kept as a single
    Parquet file is turned into a one-file glob so it can be streamed as is.
    """
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_employee_text(spark: SparkSession, path: str) -> DataFrame:
    """Employee records as comma-separated text with the fixed seven-field schema.

    No header is expected; header-like lines stay data. Missing trailing fields
    and empty fields read as NULL; nothing is trimmed.
    """
    return spark.read.csv(
        path, schema=EMPLOYEES, sep=",", quote="", escape="", header=False,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="PERMISSIVE",
    )


def read_department_text(spark: SparkSession, path: str) -> DataFrame:
    """Department lookup text (``dept_no,dept_name``) with its file order.

    File order is captured at the scan as ``line_key`` (file path, split start,
    position within the split), an orderable struct, so a later line can
    override an earlier one after any shuffle without ranking the whole file.
    Blank lines are skipped; an empty name reads as NULL.
    """
    raw = spark.read.text(path).select(
        "value",
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        ).alias("line_key"),
    )
    parts = F.split(F.col("value"), ",", 2)
    return raw.where(F.col("value") != "").select(
        F.get(parts, 0).alias("dept_no"),
        F.nullif(F.get(parts, 1), F.lit("")).alias("dept_name"),
        "line_key",
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_id, file_path, line) for every line of the text files at ``path``.

    ``line_id`` is unique within the read; files are split across tasks by size.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("line"),
    )


def drop_header_rows(df: DataFrame, column: str, header: str) -> DataFrame:
    """Drop every row whose ``column`` is exactly ``header``, wherever it occurs (case-sensitive)."""
    return df.where(~F.col(column).eqNullSafe(F.lit(header)))


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ratings in the ``userId,movieId,rating,timestamp`` text format, as a ratings table.

    Header lines are dropped wherever they appear; the epoch-seconds timestamp
    becomes ``rated_at`` and the file's modification time ``loaded_at``.
    Fields that do not parse become NULL and are left to the validation job.
    """
    raw = spark.read.csv(path, schema="userId STRING, movieId STRING, rating STRING, timestamp STRING", header=False)
    raw = drop_header_rows(raw, "userId", "userId").select("*", "_metadata.file_modification_time")
    return raw.select(
        F.col("userId").try_cast("bigint").alias("user_id"),
        F.col("movieId").try_cast("bigint").alias("movie_id"),
        F.col("rating").try_cast("double").alias("rating"),
        F.timestamp_seconds(F.col("timestamp").try_cast("bigint")).alias("rated_at"),
        F.col("file_modification_time").alias("loaded_at"),
    )
