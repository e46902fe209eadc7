"""Movie scores that allow for generous and harsh raters, against a dense solution."""

import numpy as np
from pyspark.sql import functions as F

from sparktally.functions.ratings import latest_per_user_movie, usable_rating
from sparktally.operators.offsets import movie_offsets
from sparktally.plans import charts, movies
from sparktally.sources.tables import read_table


def solve(rows, damping=5.0):
    """(mean, offsets by movie) of (user, movie, rating) rows, by the normal equations."""
    users, titles = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    place = {("u", u): i for i, u in enumerate(users)} | {("m", m): len(users) + i for i, m in enumerate(titles)}
    mean, left, right = np.mean([r[2] for r in rows]), damping * np.eye(len(place)), np.zeros(len(place))
    for user, movie, rating in rows:
        both = [place["u", user], place["m", movie]]
        left[np.ix_(both, both)] += 1
        right[both] += rating - mean
    found = np.linalg.solve(left, right)
    return mean, {m: found[place["m", m]] for m in titles}


def test_scores_equal_a_dense_solution(spark, odd):
    known = movies.parse_movies(spark, odd)
    current = latest_per_user_movie(read_table(spark, odd, "ratings").where(usable_rating())).join(known, "movie_id", "left_semi")
    mean, offsets = solve([(r["user_id"], r["movie_id"], r["rating"]) for r in current.collect()])
    found = {r["movie_id"]: r["fair_score"] for r in charts.bias_adjusted_movie_scores(spark, odd).collect()}
    assert set(found) == set(offsets)
    assert all(abs(found[m] - mean - offsets[m]) < 2e-4 for m in found)


def test_harsh_raters_do_not_sink_a_movie(spark):
    rows = [(u, m, 2.0 if u < 20 else -1.0) for u in range(40) for m in range(10)] + [(u, 10 + (u >= 20), 2.0 if u < 20 else -1.0) for u in range(40)]
    found = {r["movie_id"]: r["offset"] for r in movie_offsets(spark.createDataFrame(rows, "user_id long, movie_id long, value double")).collect()}
    assert abs(found[10] - found[11]) < 1.5  # their plain means are 3 apart
    assert movie_offsets(spark.createDataFrame([], "user_id long, movie_id long, value double")).count() == 0
