"""Features of ratings for training models, without looking into the future."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ratings import latest_per_user_movie, mean_of, usable_rating
from ..operators.asof import totals_as_of
from ..session import materialize
from ..sources.tables import read_table


def features_as_of(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of a movie, with the counts and means of what had arrived before it was given.

    Every usable row that had arrived counts, repeated and replaced ones too.
    """
    usable = ratings.where(usable_rating())
    features = materialize(latest_per_user_movie(usable).select("user_id", "movie_id", "rating", "rated_at"), "current_ratings")
    # Ratings are summed in half steps: exact, and whole numbers are a third as wide as decimals.
    facts = usable.select("user_id", "movie_id", "loaded_at", F.lit(1).cast("bigint").alias("_n"), (F.col("rating") * 2).cast("bigint").alias("_sum"))
    for name in ("movie", "user"):
        found = totals_as_of(features, facts, f"{name}_id", "rated_at", "loaded_at", {f"{name}_n": "_n", f"{name}_sum": "_sum"})
        # Stored in between, as the second pass reads its moments twice.
        features = materialize(found, "movie_totals") if name == "movie" else found
    means = [c for name in ("movie", "user") for c in (F.col(f"{name}_n"), mean_of(F.col(f"{name}_sum") * F.lit(Decimal("0.5")), f"{name}_n").alias(f"{name}_avg"))]
    return features.select("user_id", "movie_id", "rating", "rated_at", *means)


def rating_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_as_of(read_table(spark, data_dir, "ratings"))


def run_rating_features(spark: SparkSession, ratings_path: str, output_table: str) -> None:
    """Write the features of every current rating."""
    features_as_of(spark.read.parquet(ratings_path)).write.mode("errorifexists").parquet(output_table)


# ---- DuckDB SQL stating what the query above returns ------------------------------------

RATING_FEATURES_AS_OF_SQL = """
WITH r AS (
  SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL AND rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)),
c AS (
  SELECT user_id, movie_id, rating, rated_at FROM r
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, loaded_at DESC, rating DESC) = 1),
m AS (
  SELECT DISTINCT movie_id, loaded_at, count(*) OVER w AS n, sum(2 * rating) OVER w AS s
  FROM r WINDOW w AS (PARTITION BY movie_id ORDER BY loaded_at)),
u AS (
  SELECT DISTINCT user_id, loaded_at, count(*) OVER w AS n, sum(2 * rating) OVER w AS s
  FROM r WINDOW w AS (PARTITION BY user_id ORDER BY loaded_at))
SELECT c.user_id, c.movie_id, c.rating, c.rated_at,
       coalesce(m.n, 0)::BIGINT AS movie_n, m.s / (2 * m.n) AS movie_avg,
       coalesce(u.n, 0)::BIGINT AS user_n, u.s / (2 * u.n) AS user_avg
FROM c ASOF LEFT JOIN m ON c.movie_id = m.movie_id AND c.rated_at > m.loaded_at
       ASOF LEFT JOIN u ON c.user_id = u.user_id AND c.rated_at > u.loaded_at
"""
