"""Stays in departments, features as of a moment, and rows behind the watermark, on small made-up rows."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from sparktally.functions.ratings import latest_per_user_movie
from sparktally.operators.asof import totals_as_of
from sparktally.plans import histories
from sparktally.sources.tables import RATINGS
from sparktally.streaming import lateness


def test_stays_merge_and_unusable_rows_keep_their_reason(spark):
    rows = [("1", "d1", "2001-02-03"), ("1", "d1", "05/03/2001"), ("1", "d2", "2002-01-01"), ("1", "d1", "2003-01-01"), ("1", "d1", "2003-01-01"),
            ("2", "d1", "2001-02-30"), ("2", None, "2001-02-03"), (None, "d1", "2001-02-03"), ("2", "d1", "2001-2-3"), ("emp_no", "dept_no", "hire_date")]
    emp = spark.createDataFrame([(e, None, "a", "b", "F", h, d) for e, d, h in rows], "emp_no string, birth_date string, first_name string, last_name string, gender string, hire_date string, dept_no string")
    stays = sorted((tuple(r) for r in histories.department_stays(emp).collect()), key=str)
    assert stays == [("1", "d1", date(2001, 2, 3), date(2002, 1, 1)), ("1", "d1", date(2003, 1, 1), None), ("1", "d2", date(2002, 1, 1), date(2003, 1, 1))]
    reasons = histories.hires(emp)[1].groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in reasons} == {"no such hire date": 3, "no department": 1, "no employee number": 1}


def test_totals_exclude_what_arrives_at_the_same_moment(spark):
    at = lambda s: datetime.fromtimestamp(s, timezone.utc)
    facts = spark.createDataFrame([("a", at(10), 1), ("a", at(10), 2), ("a", at(4000), 4), ("b", at(5), 8)], "k string, t timestamp, v long")
    moments = spark.createDataFrame([("a", at(s), s) for s in (9, 10, 11, 3999, 4000, 4001, 90_000)] + [("c", at(50), 0)], "k string, t timestamp, v long")
    found = totals_as_of(moments, facts, "k", "t", "t", {"total": "v"})
    assert found.columns == ["k", "t", "v", "total"]
    assert {(r["k"], r["v"]): r["total"] for r in found.collect()} == {
        ("a", 9): 0, ("a", 10): 0, ("a", 11): 3, ("a", 3999): 3, ("a", 4000): 3, ("a", 4001): 7, ("a", 90_000): 7, ("c", 0): 0,
    }


def test_the_watermark_survives_a_restart(spark, scratch):
    at = lambda day, hour: datetime(2024, 1, day, hour, 30, tzinfo=timezone.utc)
    rows = [(1, 1, 1.0, at(5, 12), at(6, 1)), (2, 1, 1.0, at(1, 0), at(6, 2)), (3, 1, 1.0, at(4, 10), at(7, 1)), (4, 1, 1.0, at(4, 12), at(7, 2)),
            (5, 1, 1.0, at(9, 0), at(7, 3)), (6, 1, 1.0, at(4, 11), at(7, 4)), (7, 1, 1.0, at(7, 23), at(8, 0)), (8, 1, 1.0, None, at(8, 1))]
    ratings = spark.createDataFrame(rows, RATINGS)
    source, root = f"{scratch}/arrivals", f"{scratch}/state"
    for users in ((1, 3), (4, 5), (6, 8)):  # a load day is cut in two by the restart
        ratings.where(F.col("user_id").between(*users)).coalesce(1).write.mode("append").parquet(source)
        lateness.run_dropped_rows(spark, source, root)
    lateness.run_dropped_rows(spark, source, root)
    found = {r["user_id"]: r["lateness_s"] for r in lateness.published_dropped_rows(spark, root).collect()}
    assert found == {3: 26 * 3600, 6: 25 * 3600, 7: 25 * 3600}


def test_sittings_are_not_merged_into_few_tasks(spark, sf001):
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = histories.rating_sessions(spark, sf001).select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks == partitions


def test_current_ratings_shuffle_one_value_and_keep_all_three(spark):
    rows = spark.sql("""SELECT * FROM VALUES (1L, 2L, 4.5D, timestamp'1969-12-31 23:59:59.5', timestamp'2020-01-01 00:00:00.000001'),
        (1L, 2L, 5.0D, timestamp'1969-12-31 23:59:59.4', timestamp'2021-01-01') AS t(user_id, movie_id, rating, rated_at, loaded_at)""")
    found = latest_per_user_movie(rows)
    assert found.exceptAll(rows.where("rating = 4.5")).count() == 0 and found.count() == 1
    assert "max_by" not in found._jdf.queryExecution().executedPlan().toString()
