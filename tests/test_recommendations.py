"""Personal recommendations on made-up ratings with clear tastes, and on ratings without any."""

import random
import time
from datetime import datetime, timezone

import pandas as pd
from sparktally.plans import movies
from sparktally.session import SHUFFLE_CLEANUP_CONF, materialize, shuffles_removed
from sparktally.sources.tables import RATINGS


def made_up(spark, n_users=160):
    """Users of two tastes: each rates movies of one half highly, over ten years, and a few of the other half badly."""
    rng, rows = random.Random(8), []
    for user in range(n_users):
        own = [m * 2 + user % 2 for m in range(60)]
        for movie, stars in [(m, 5.0) for m in rng.sample(own, 24)] + [(m * 2 + 1 - user % 2, 1.0) for m in rng.sample(range(60), 3)]:
            at = datetime(rng.randrange(2016, 2026), 3, 4, tzinfo=timezone.utc)
            rows.append((user, movie, stars, at, at))
    catalogue = spark.createDataFrame([(m, f"movie {m}") for m in range(120)], "movie_id long, title string")
    return spark.createDataFrame(rows, RATINGS), catalogue


def test_stored_steps_leave_no_shuffle_files(spark):
    files = lambda: spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ").count("/shuffle_")
    before = files()
    with shuffles_removed(spark):
        stored = materialize(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count())
    for _ in range(100):
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before and stored.count() == 7
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
