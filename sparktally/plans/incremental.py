"""Persistent tables kept current batch by batch.

Each job folds pending batches (files or load days) into a versioned table and
records the batch keys it applied in the same commit. A rerun skips applied
keys, so a batch is never counted twice, and a stop between writing and
committing leaves the previous version in force.

Commits are merge-on-read: a commit adds one folder holding just the batch's
aggregate (its cost is the batch, not the table), readers combine the folders
with a partial aggregation, and once a part has ``compact_after`` folders the
next commit rewrites it as one aggregated folder. State stays bounded by the
number of keys (words, movies, user-movie pairs) times that small factor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ratings import EXACT, has_rating, latest_per_user_movie, usable_rating, utc_date
from ..functions.text import words
from ..session import materialize, run_dir
from ..sources.tables import read_table
from ..sources.versioned import Append, VersionedTable

WORD_STATE = "word STRING, n BIGINT"
FILE_KEYS = "file_path STRING"
MOVIE_STATE = "movie_id BIGINT, n_ratings BIGINT, sum_exact DECIMAL(38,10)"
DAY_KEYS = "load_date DATE"
CURRENT_STATE = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, loaded_at TIMESTAMP"
COMPACT_AFTER = 8
# A backlog is applied in commits of up to this many load days, so a stop costs no more than their work.
DAYS_PER_COMMIT = 366


def _fold(
    table: VersionedTable, part: str, delta: DataFrame, combine: Callable[[DataFrame], DataFrame],
    schema: str, compact_after: int,
):
    """Add ``delta`` as one more folder of ``part``, or compact the part with it when it has enough folders."""
    if len(table.folders(part)) + 1 >= compact_after:
        return combine(table.read(part, schema).unionByName(delta))
    return Append(delta)


def _distinct(df: DataFrame) -> DataFrame:
    return df.distinct()


def _day_start(day: date) -> Column:
    return F.timestamp_seconds(F.lit((day - date(1970, 1, 1)).days * 86_400))


def _pending_days(table: VersionedTable, ratings: DataFrame, days_per_commit: int) -> Iterator[tuple[list[date], DataFrame]]:
    """Load days not yet applied, oldest first, with their rows, in runs of ``days_per_commit``.

    Each run reads its range of ``loaded_at`` only. A day counts as applied once it is
    committed; one value per calendar day passes through the driver.
    """
    done = table.read("done", DAY_KEYS)
    days = ratings.select(utc_date("loaded_at").alias("load_date")).distinct().join(done, "load_date", "left_anti")
    pending = sorted(r.load_date for r in days.where(F.col("load_date").isNotNull()).collect())
    for i in range(0, len(pending), days_per_commit):
        run = pending[i : i + days_per_commit]
        in_range = (F.col("loaded_at") >= _day_start(run[0])) & (
            F.col("loaded_at") < _day_start(run[-1] + timedelta(days=1))
        )
        # Days between the first and the last that were applied before stay out.
        rows = ratings.where(in_range).withColumn("load_date", utc_date("loaded_at")).join(done, "load_date", "left_anti")
        yield run, rows


# ---- word counts by file batches -------------------------------------------------------

def _sum_words(df: DataFrame) -> DataFrame:
    return df.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def word_counts_of(spark: SparkSession, state_root: str) -> DataFrame:
    return _sum_words(VersionedTable(spark, state_root).read("table", WORD_STATE))


def update_word_counts(
    spark: SparkSession, lines: DataFrame, state_root: str, batches: int = 4, compact_after: int = COMPACT_AFTER
) -> DataFrame:
    """Fold files not yet counted into the word-count table at ``state_root``, in ``batches`` commits.

    Files are assigned to batches by a hash of their path, so every file's
    lines go into exactly one batch and no file list passes through the driver.
    The lines are counted once, for all batches.
    """
    table = VersionedTable(spark, state_root)
    done = table.read("done", FILE_KEYS)
    batch_of = F.pmod(F.xxhash64("file_path"), F.lit(batches)).cast("int").alias("_batch")
    pending = lines.join(done, "file_path", "left_anti")
    occurrences = pending.select(batch_of, F.explode(words("line")).alias("word"))
    counts = materialize(occurrences.groupBy("_batch", "word").agg(F.count(F.lit(1)).alias("n")), "pending_words")
    files = materialize(pending.select(batch_of, "file_path").distinct(), "pending_files")
    for b in range(batches):
        batch = counts.where(F.col("_batch") == b).select("word", "n")
        read = files.where(F.col("_batch") == b).select("file_path")
        table.commit(
            {
                "table": _fold(table, "table", batch, _sum_words, WORD_STATE, compact_after),
                "done": _fold(table, "done", read, _distinct, FILE_KEYS, compact_after),
            },
            note=f"file batch {b} of {batches}",
        )
    return word_counts_of(spark, state_root)


def incremental_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "doc_lines")
    return update_word_counts(spark, lines, run_dir(spark, "incremental_word_count"))


# ---- per-movie sums by load day --------------------------------------------------------

def _sum_movies(df: DataFrame) -> DataFrame:
    return df.groupBy("movie_id").agg(
        F.sum("n_ratings").cast("bigint").alias("n_ratings"), F.sum("sum_exact").cast(EXACT).alias("sum_exact")
    )


def movie_totals_of(spark: SparkSession, state_root: str) -> DataFrame:
    state = _sum_movies(VersionedTable(spark, state_root).read("table", MOVIE_STATE))
    total = F.col("sum_exact").cast("double")
    return state.select("movie_id", "n_ratings", total.alias("sum_rating"), (total / F.col("n_ratings")).alias("avg_rating"))


def update_movie_totals(
    spark: SparkSession, ratings: DataFrame, state_root: str, days_per_commit: int = DAYS_PER_COMMIT,
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """Fold each pending load day's per-movie counts and exact sums into the table at ``state_root``.

    A daily run commits one day; a backlog is committed in runs of ``days_per_commit`` days.
    """
    table = VersionedTable(spark, state_root)
    rated = ratings.where(F.col("movie_id").isNotNull() & has_rating())
    for days, batch in _pending_days(table, rated, days_per_commit):
        partial = batch.groupBy("movie_id").agg(
            F.count(F.lit(1)).alias("n_ratings"), F.sum(F.col("rating").cast(EXACT)).alias("sum_exact")
        )
        applied = spark.createDataFrame([(d,) for d in days], DAY_KEYS)
        table.commit(
            {
                "table": _fold(table, "table", partial, _sum_movies, MOVIE_STATE, compact_after),
                "done": _fold(table, "done", applied, _distinct, DAY_KEYS, compact_after),
            },
            note=f"load days {days[0]} to {days[-1]}",
        )
    return movie_totals_of(spark, state_root)


def incremental_movie_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "ratings")
    return update_movie_totals(spark, ratings, run_dir(spark, "incremental_movie_averages"))


# ---- current ratings by load day -------------------------------------------------------

def current_ratings_of(spark: SparkSession, state_root: str) -> DataFrame:
    return latest_per_user_movie(VersionedTable(spark, state_root).read("table", CURRENT_STATE))


def upsert_current_ratings(
    spark: SparkSession, ratings: DataFrame, state_root: str, days_per_commit: int = DAYS_PER_COMMIT,
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """Merge load days, oldest first, into the current-ratings table at ``state_root``.

    A stored row is replaced only by a later one (rated_at, then loaded_at,
    then rating), so reapplying a day changes nothing; applied days are
    recorded in the same commit as the merged rows.
    """
    table = VersionedTable(spark, state_root)
    for days, rows in _pending_days(table, ratings.where(usable_rating()), days_per_commit):
        batch = latest_per_user_movie(rows)
        applied = spark.createDataFrame([(d,) for d in days], DAY_KEYS)
        table.commit(
            {
                "table": _fold(table, "table", batch, latest_per_user_movie, CURRENT_STATE, compact_after),
                "done": _fold(table, "done", applied, _distinct, DAY_KEYS, compact_after),
            },
            note=f"load days {days[0]} to {days[-1]}",
        )
    return current_ratings_of(spark, state_root)


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "ratings")
    return upsert_current_ratings(spark, ratings, run_dir(spark, "upsert_ratings"))
