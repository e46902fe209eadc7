"""Published movie boards: monthly charts, and scores that allow for generous and harsh raters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ratings import exact_sum, latest_per_user_movie, mean_of, usable_rating, utc_month
from ..operators.offsets import movie_offsets
from ..operators.ordering import top_k_per_group
from ..session import materialize
from ..sources.tables import read_table
from .movies import PARSE_MOVIES_SQL, catalogue


def monthly_movie_charts(spark: SparkSession, data_dir: str, places: int = 30) -> DataFrame:
    """The movies that most users rated in each month, with their earlier places.

    Users are counted per month and movie in two levels, so a hot movie's rows
    combine inside tasks; past places are looked up among chart rows only.
    """
    rows = read_table(spark, data_dir, "ratings").where("rated_at is not null and movie_id is not null")
    users = rows.select(utc_month("rated_at").alias("month"), "movie_id", "user_id").distinct()
    counts = users.groupBy("month", "movie_id").agg(F.count(F.lit(1)).alias("n_users"))
    movies = catalogue(read_table(spark, data_dir, "movie_lines")).select("movie_id", "title")
    charts = top_k_per_group(counts.join(movies, "movie_id"), ["month"], places, [F.desc("n_users"), "movie_id"])
    so_far = Window.partitionBy("movie_id").orderBy("month")
    month_before = F.lag("month").over(so_far) == F.add_months("month", -1)
    return charts.select(
        "month", "rank", "movie_id", "title", "n_users", F.when(month_before, F.lag("rank").over(so_far)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("peak_rank"), F.row_number().over(so_far).cast("long").alias("months_on_chart"),
    )


def fair_scores(movies: DataFrame, ratings: DataFrame, damping: float = 5.0) -> DataFrame:
    """Per catalogue movie with a current rating: raters, plain mean, and the mean it would have with average raters."""
    current = latest_per_user_movie(ratings.where(usable_rating())).join(movies.select("movie_id"), "movie_id", "left_semi")
    current = materialize(current.select("user_id", "movie_id", "rating"), "current_ratings")
    n, total = current.agg(F.count(F.lit(1)), exact_sum()).first()
    mean = float(total / n) if n else 0.0
    offsets = movie_offsets(current.select("user_id", "movie_id", (F.col("rating") - mean).alias("value")), damping)
    plain = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_users"), exact_sum().alias("_sum"))
    return movies.join(plain, "movie_id").join(offsets, "movie_id").select(
        "movie_id", "title", "n_users", mean_of("_sum", "n_users").alias("avg_rating"), (F.col("offset") + mean).alias("fair_score")
    )


def bias_adjusted_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return fair_scores(catalogue(read_table(spark, data_dir, "movie_lines")), read_table(spark, data_dir, "ratings"))


# ---- DuckDB SQL stating what the query above returns ------------------------------------

MONTHLY_MOVIE_CHARTS_SQL = f"""
WITH cat AS ({PARSE_MOVIES_SQL}),
n AS (SELECT date_trunc('month', timezone('UTC', rated_at))::DATE AS month, movie_id, title, count(DISTINCT user_id)::BIGINT AS n_users
      FROM ratings JOIN cat USING (movie_id) WHERE rated_at IS NOT NULL GROUP BY ALL),
c AS (SELECT *, (row_number() OVER (PARTITION BY month ORDER BY n_users DESC, movie_id))::INT AS rank FROM n QUALIFY rank <= 30)
SELECT c.month, c.rank, c.movie_id, c.title, c.n_users, p.rank AS previous_rank,
       (SELECT min(rank) FROM c AS e WHERE e.movie_id = c.movie_id AND e.month <= c.month) AS peak_rank,
       (SELECT count(*) FROM c AS e WHERE e.movie_id = c.movie_id AND e.month <= c.month) AS months_on_chart
FROM c LEFT JOIN c AS p ON p.movie_id = c.movie_id AND p.month = c.month - INTERVAL 1 MONTH
"""
