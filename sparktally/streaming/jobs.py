"""Streaming jobs. Each ``run_*`` function drains what is available in ``source``
(a folder or glob of arriving files) and stops; calling it again later with the
same checkpoint continues where it left off. The query functions stream a
table of a data folder and return the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ratings import EXACT, has_rating, mean_of
from ..plans.employees import department_lookup, enrich_with_lookup, quarantined_employees
from ..plans.movies import best_distinct_averages, catalogue
from ..plans.text import count_words
from ..session import run_dir
from ..sources.sinks import path_exists
from ..sources.tables import DOC_LINES, EMPLOYEES, RATINGS, read_table, stream_source_path, table_path
from ..sources.versioned import staged
from .publish import board_writer, changelog_writer, latest_batch, latest_per_key, read_stream, run_to_end

WORD_COUNTS = "word STRING, n BIGINT"
MOVIE_TOTALS = "movie_id BIGINT, n_ratings BIGINT, sum_exact DECIMAL(38,10)"
HOURLY = "window_start TIMESTAMP, window_end TIMESTAMP, n_rows BIGINT, n_rated BIGINT, sum_exact DECIMAL(38,10)"
BOARD = "rank INT, movie_id BIGINT, title STRING, avg_rating DOUBLE"
ENRICHED = "emp_no STRING, dept_no STRING, first_name STRING, gender STRING, dept_name STRING"


def _start(df: DataFrame, mode: str, sink, checkpoint: str):
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# ---- word counts -----------------------------------------------------------------------

def run_streaming_word_count(
    spark: SparkSession, source: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None,
    compact_every: int = 100,
) -> None:
    lines = read_stream(spark, source, DOC_LINES, max_files_per_trigger=max_files_per_trigger)
    sink = changelog_writer(output, ["word"], WORD_COUNTS + ", batch_id BIGINT", compact_every)
    run_to_end(_start(count_words(lines), "update", sink, checkpoint))


def streaming_word_counts(spark: SparkSession, output: str) -> DataFrame:
    return latest_per_key(spark, output, ["word"], WORD_COUNTS + ", batch_id BIGINT").select("word", "n")


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "streaming_word_count")
    source = stream_source_path(table_path(data_dir, "doc_lines"))
    run_streaming_word_count(spark, source, f"{root}/checkpoint", f"{root}/counts")
    return streaming_word_counts(spark, f"{root}/counts")


# ---- per-movie averages ----------------------------------------------------------------

def _movie_totals(ratings: DataFrame) -> DataFrame:
    rated = ratings.where(F.col("movie_id").isNotNull() & has_rating())
    return rated.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum(F.col("rating").cast(EXACT)).alias("sum_exact")
    )


def run_streaming_movie_averages(
    spark: SparkSession, source: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None,
    compact_every: int = 100,
) -> None:
    ratings = read_stream(spark, source, RATINGS, max_files_per_trigger=max_files_per_trigger)
    sink = changelog_writer(output, ["movie_id"], MOVIE_TOTALS + ", batch_id BIGINT", compact_every)
    run_to_end(_start(_movie_totals(ratings), "update", sink, checkpoint))


def streaming_movie_results(spark: SparkSession, output: str) -> DataFrame:
    totals = latest_per_key(spark, output, ["movie_id"], MOVIE_TOTALS + ", batch_id BIGINT")
    total = F.col("sum_exact").cast("double")
    return totals.select("movie_id", "n_ratings", total.alias("sum_rating"), (total / F.col("n_ratings")).alias("avg_rating"))


def streaming_movie_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "streaming_movie_averages")
    source = stream_source_path(table_path(data_dir, "ratings"))
    run_streaming_movie_averages(spark, source, f"{root}/checkpoint", f"{root}/totals")
    return streaming_movie_results(spark, f"{root}/totals")


# ---- hourly event-time windows -----------------------------------------------------------

def _hourly(ratings: DataFrame, watermark: str | None) -> DataFrame:
    rows = ratings.where(F.col("rated_at").isNotNull())
    if watermark:
        rows = rows.withWatermark("rated_at", watermark)
    rated = has_rating()
    agg = rows.groupBy(F.window("rated_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(rated).alias("n_rated"),
        F.sum(F.when(rated, F.col("rating").cast(EXACT))).alias("sum_exact"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_rows", "n_rated", "sum_exact"
    )


def run_streaming_hourly_counts(
    spark: SparkSession, source: str, checkpoint: str, output: str,
    watermark: str | None = None, max_files_per_trigger: int | None = None, compact_every: int = 100,
) -> None:
    """Tumbling UTC hours of rated_at. Without ``watermark`` no row is ever dropped for
    lateness (window state is kept); with one, rows behind it are dropped and
    closed windows leave the state store."""
    ratings = read_stream(spark, source, RATINGS, max_files_per_trigger=max_files_per_trigger)
    sink = changelog_writer(output, ["window_start"], HOURLY + ", batch_id BIGINT", compact_every)
    run_to_end(_start(_hourly(ratings, watermark), "update", sink, checkpoint))


def streaming_hourly_results(spark: SparkSession, output: str) -> DataFrame:
    rows = latest_per_key(spark, output, ["window_start"], HOURLY + ", batch_id BIGINT")
    avg = F.when(F.col("n_rated") > 0, F.col("sum_exact").cast("double") / F.col("n_rated"))
    return rows.select("window_start", "window_end", "n_rows", avg.alias("avg_rating"))


def streaming_hourly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "streaming_hourly_rating_counts")
    source = stream_source_path(table_path(data_dir, "ratings"))
    run_streaming_hourly_counts(spark, source, f"{root}/checkpoint", f"{root}/hours")
    return streaming_hourly_results(spark, f"{root}/hours")


def windowed_counts_with_watermark(
    spark: SparkSession, arrivals: str, root: str, watermark: str = "1 day", max_files_per_trigger: int = 1
) -> DataFrame:
    """Hourly counts over arrival files with a lateness watermark; returns the published windows.

    The watermark trails the newest event time by ``watermark``. As in Spark's
    stateful operators, a micro-batch's rows are judged late against the
    watermark reached by the batch before it, and late rows are dropped.
    """
    run_streaming_hourly_counts(
        spark, arrivals, f"{root}/checkpoint", f"{root}/hours", watermark=watermark,
        max_files_per_trigger=max_files_per_trigger,
    )
    return streaming_hourly_results(spark, f"{root}/hours")


# ---- live top-rated board --------------------------------------------------------------

def run_streaming_top_rated(
    spark: SparkSession, source: str, movies: DataFrame, checkpoint: str, output: str,
    k: int = 30, max_files_per_trigger: int | None = None,
) -> None:
    """Per-movie counts and exact sums live in the state store; after every micro-batch
    the board of the k best distinct averages is recomputed against the static
    catalogue (one row per movie) and republished."""
    ratings = read_stream(spark, source, RATINGS, max_files_per_trigger=max_files_per_trigger)

    def publish(totals: DataFrame, batch_id: int) -> None:
        as_ratings = totals.select(
            "movie_id", F.col("n_ratings"), F.col("sum_exact")
        )
        averages = movies.join(as_ratings, "movie_id", "left").select(
            "movie_id", "title",
            mean_of("sum_exact", "n_ratings", 0.0).alias("avg_rating"),
        )
        board_writer(output)(best_distinct_averages(averages, k), batch_id)

    run_to_end(_start(_movie_totals(ratings), "complete", publish, checkpoint))


def streaming_board(spark: SparkSession, output: str) -> DataFrame:
    return latest_batch(spark, output, BOARD + ", batch_id BIGINT").select("rank", "movie_id", "title", "avg_rating")


def streaming_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "streaming_top_rated")
    movies = staged(spark, catalogue(read_table(spark, data_dir, "movie_lines")), f"{root}/catalogue")
    source = stream_source_path(table_path(data_dir, "ratings"))
    run_streaming_top_rated(spark, source, movies, f"{root}/checkpoint", f"{root}/board")
    return streaming_board(spark, f"{root}/board")


# ---- employee enrichment ---------------------------------------------------------------

def run_streaming_enrich(
    spark: SparkSession, source: str, lookup: DataFrame, root: str, fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Two append-only file-sink queries over the same arriving rows: enriched valid
    rows to ``root/enriched`` and rows missing a key field to ``root/quarantine``.
    The file sink's own commit log makes each append exactly-once across restarts."""
    # Employee text records: comma-separated, no header, no quoting, nothing trimmed.
    text_options = {"sep": ",", "quote": "", "escape": "", "header": "false",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    emp = read_stream(
        spark, source, EMPLOYEES, fmt=fmt, max_files_per_trigger=max_files_per_trigger,
        options=text_options if fmt == "csv" else None,
    )
    enriched = enrich_with_lookup(emp, lookup)
    for name, df in (("enriched", enriched), ("quarantine", quarantined_employees(emp))):
        q = (
            df.writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", f"{root}/checkpoint-{name}")
            .option("path", f"{root}/{name}")
            .trigger(availableNow=True)
            .start()
        )
        run_to_end(q)


def streaming_enriched(spark: SparkSession, root: str) -> DataFrame:
    if not path_exists(spark, f"{root}/enriched"):
        return spark.createDataFrame([], ENRICHED)
    return spark.read.parquet(f"{root}/enriched").select("emp_no", "dept_no", "first_name", "gender", "dept_name")


def streaming_enrich_by_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "streaming_enrich_by_lookup")
    lookup = staged(spark, department_lookup(read_table(spark, data_dir, "departments")), f"{root}/lookup")
    source = stream_source_path(table_path(data_dir, "employees"))
    run_streaming_enrich(spark, source, lookup, root)
    return streaming_enriched(spark, root)
