"""Offsets of movies and users that together explain ratings best."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def movie_offsets(rows: DataFrame, damping: float = 5.0, precision: float = 1e-4) -> DataFrame:
    """(movie_id, offset) of the least-squares fit value = user's offset + movie's offset, with squared offsets times ``damping``.

    ``rows`` has one ``value`` per user_id and movie_id and is read in every
    pass: store it first. With the users' offsets eliminated, the movies' solve
    one linear system, whose smallest eigenvalue is at least ``damping``. The
    method of conjugate gradients solves it, and stops once that bound puts every
    offset within ``precision``. A pass sums over the rows twice, by user and by
    movie; what is kept between passes is one row per movie, in the shared folder.
    """
    users = rows.groupBy("user_id").agg((F.sum("value") / (F.count(F.lit(1)) + damping)).alias("_user"))
    start = rows.join(users, "user_id").groupBy("movie_id").agg(
        (F.count(F.lit(1)) + damping).alias("weight"), F.sum(F.col("value") - F.col("_user")).alias("left")
    )
    state = materialize(start.select("movie_id", "weight", F.lit(0.0).alias("offset"), "left", (F.col("left") / F.col("weight")).alias("step")), "offsets")
    size, error = state.agg(F.sum(F.col("left") * F.col("left") / F.col("weight")), F.sum(F.col("left") * F.col("left"))).first()
    while error and error**0.5 > damping * precision:
        shared = rows.join(state.select("movie_id", "step"), "movie_id").groupBy("user_id").agg(
            (F.sum("step") / (F.count(F.lit(1)) + damping)).alias("_user")
        )
        back = rows.join(shared, "user_id").groupBy("movie_id").agg(F.sum("_user").alias("_back"))
        image = F.col("weight") * F.col("step") - F.col("_back")
        state = materialize(state.join(back, "movie_id").withColumn("image", image).drop("_back"), "offsets")
        along = size / state.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
        state = state.withColumn("offset", F.col("offset") + along * F.col("step")).withColumn("left", F.col("left") - along * F.col("image")).drop("image")
        before = size
        size, error = state.agg(F.sum(F.col("left") * F.col("left") / F.col("weight")), F.sum(F.col("left") * F.col("left"))).first()
        state = state.withColumn("step", F.col("left") / F.col("weight") + size / before * F.col("step"))
    return state.select("movie_id", "offset")
