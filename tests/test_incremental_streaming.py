"""Incremental and streaming jobs end with the same rows as their batch counterparts,
also when stopped and restarted, or when a batch is offered again."""

import time

import pytest
from pyspark.sql import functions as F

from sparktally.functions.ratings import usable_rating, utc_date
from sparktally.plans import incremental, movies, text
from sparktally.plans.employees import department_lookup, enrich_with_lookup
from sparktally.sources.tables import read_table
from sparktally.sources.versioned import VersionedTable
from sparktally.streaming import jobs

from .oracle import spark_rows


def _same(a, b):
    assert spark_rows(a) == spark_rows(b)


def test_incremental_word_count_resumes_without_double_counting(spark, sf001, scratch):
    lines = read_table(spark, sf001, "doc_lines")
    files = sorted(r.file_path for r in lines.select("file_path").distinct().collect())
    first = lines.where(F.col("file_path") == files[0])
    state = f"{scratch}/wc"
    incremental.update_word_counts(spark, first, state, batches=2, compact_after=3)
    # The whole corpus arrives later, including the file already counted.
    result = incremental.update_word_counts(spark, lines, state, batches=3, compact_after=3)
    _same(result, text.count_words(lines))
    versions = len(VersionedTable(spark, state).commits())
    again = incremental.update_word_counts(spark, lines, state, batches=3)
    _same(again, text.count_words(lines))
    assert len(VersionedTable(spark, state).commits()) == versions + 3


def test_incremental_movie_averages_skip_applied_days(spark, sf001, scratch):
    ratings = read_table(spark, sf001, "ratings")
    state = f"{scratch}/movies"
    early = ratings.where(F.col("loaded_at") < F.lit("2016-01-01").cast("timestamp"))
    incremental.update_movie_totals(spark, early, state, days_per_commit=400, compact_after=3)
    result = incremental.update_movie_totals(spark, ratings, state, days_per_commit=900, compact_after=3)
    again = incremental.update_movie_totals(spark, ratings, state)
    expected = movies.rating_totals(ratings).select(
        "movie_id", "n_ratings", F.col("sum_rating").cast("double").alias("sum_rating"),
        (F.col("sum_rating").cast("double") / F.col("n_ratings")).alias("avg_rating"),
    )
    _same(result, expected)
    _same(again, expected)


def test_upsert_ratings_equals_latest_rows(spark, odd, scratch):
    ratings = read_table(spark, odd, "ratings")
    state = f"{scratch}/current"
    early = ratings.where(F.col("loaded_at") < F.lit("2018-07-01").cast("timestamp"))
    incremental.upsert_current_ratings(spark, early, state, days_per_commit=700, compact_after=2)
    result = incremental.upsert_current_ratings(spark, ratings, state, days_per_commit=700, compact_after=2)
    _same(result, movies.latest_ratings(ratings))


def test_upserts_resume_at_the_first_day_not_applied(spark, odd, scratch, monkeypatch):
    ratings = read_table(spark, odd, "ratings")
    usable = ratings.where(usable_rating())
    days = sorted(r[0] for r in usable.select(utc_date("loaded_at")).distinct().collect())
    run = len(days) // 3
    state = f"{scratch}/resumed"
    commit, notes = VersionedTable.commit, []

    def stopping(table, parts, note=""):
        if len(notes) == 2:
            raise RuntimeError("stopped")
        notes.append(note)
        return commit(table, parts, note)

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "commit", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.upsert_current_ratings(spark, ratings, state, days_per_commit=run)
    table = VersionedTable(spark, state)
    assert sorted(r.load_date for r in table.read("done").collect()) == days[: 2 * run]
    _same(incremental.upsert_current_ratings(spark, ratings, state, days_per_commit=run), movies.latest_ratings(ratings))
    assert table.commits()[2].note.startswith(f"load days {days[2 * run]} ")


def test_daily_batches_read_their_load_time_only(spark, odd, scratch):
    table = VersionedTable(spark, f"{scratch}/none")
    _, rows = next(incremental._pending_days(table, read_table(spark, odd, "ratings"), 1))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(loaded_at" in plan and "LessThan(loaded_at" in plan


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files to play the part of arriving files."""
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{p}")


def test_streaming_word_count_survives_restart(spark, sf001, scratch):
    lines = read_table(spark, sf001, "doc_lines")
    staging = f"{scratch}/staging"
    _split_into_files(lines, staging, 3)
    source = f"{scratch}/source"
    import shutil

    shutil.copytree(f"{staging}/part-0", f"{source}/a")
    jobs.run_streaming_word_count(
        spark, f"{source}/*", f"{scratch}/ckpt", f"{scratch}/out", max_files_per_trigger=1, compact_every=1
    )
    shutil.copytree(f"{staging}/part-1", f"{source}/b")
    shutil.copytree(f"{staging}/part-2", f"{source}/c")
    jobs.run_streaming_word_count(
        spark, f"{source}/*", f"{scratch}/ckpt", f"{scratch}/out", max_files_per_trigger=1, compact_every=1
    )
    # Running again with nothing new changes nothing.
    jobs.run_streaming_word_count(spark, f"{source}/*", f"{scratch}/ckpt", f"{scratch}/out")
    _same(jobs.streaming_word_counts(spark, f"{scratch}/out"), text.count_words(lines))


def test_streaming_movie_averages_match_batch(spark, odd, scratch):
    ratings = read_table(spark, odd, "ratings")
    _split_into_files(ratings, f"{scratch}/src", 4)
    jobs.run_streaming_movie_averages(spark, f"{scratch}/src/*", f"{scratch}/ckpt", f"{scratch}/out", max_files_per_trigger=1)
    got = jobs.streaming_movie_results(spark, f"{scratch}/out")
    want = movies.rating_totals(ratings).select(
        "movie_id", "n_ratings", F.col("sum_rating").cast("double").alias("sum_rating"),
        (F.col("sum_rating").cast("double") / F.col("n_ratings")).alias("avg_rating"),
    )
    _same(got, want)


def test_streaming_top_rated_matches_batch_board(spark, sf001, scratch):
    ratings = read_table(spark, sf001, "ratings")
    catalogue = movies.catalogue(read_table(spark, sf001, "movie_lines"))
    _split_into_files(ratings, f"{scratch}/src", 3)
    jobs.run_streaming_top_rated(spark, f"{scratch}/src/*", catalogue, f"{scratch}/ckpt", f"{scratch}/board", max_files_per_trigger=1)
    _same(jobs.streaming_board(spark, f"{scratch}/board"), movies.top_rated(spark, sf001))


def test_streaming_hourly_counts_keep_late_rows(spark, odd, scratch):
    ratings = read_table(spark, odd, "ratings")
    _split_into_files(ratings, f"{scratch}/src", 3)
    jobs.run_streaming_hourly_counts(spark, f"{scratch}/src/*", f"{scratch}/ckpt", f"{scratch}/out", max_files_per_trigger=1)
    got = jobs.streaming_hourly_results(spark, f"{scratch}/out")
    assert got.agg(F.sum("n_rows")).first()[0] == ratings.where(F.col("rated_at").isNotNull()).count()


def test_streaming_enrich_matches_batch(spark, odd, scratch):
    emp = read_table(spark, odd, "employees")
    lookup = department_lookup(read_table(spark, odd, "departments"))
    _split_into_files(emp, f"{scratch}/src", 2)
    root = f"{scratch}/enrich"
    jobs.run_streaming_enrich(spark, f"{scratch}/src/*", lookup, root, max_files_per_trigger=1)
    jobs.run_streaming_enrich(spark, f"{scratch}/src/*", lookup, root)
    _same(jobs.streaming_enriched(spark, root), enrich_with_lookup(emp, lookup))


def test_versioned_table_ignores_a_write_that_was_never_committed(spark, scratch):
    from sparktally.sources.versioned import Append

    table = VersionedTable(spark, f"{scratch}/t")
    one = spark.createDataFrame([(1,)], "x INT")
    table.commit({"table": one})
    # A run that wrote its data but stopped before publishing the commit record.
    spark.createDataFrame([(99,)], "x INT").write.parquet(f"{scratch}/t/v000002-stopped/table")
    assert [r.x for r in table.read("table").collect()] == [1]
    table.commit({"table": Append(spark.createDataFrame([(2,)], "x INT"))})
    assert sorted(r.x for r in table.read("table").collect()) == [1, 2]
    table.commit({"table": spark.createDataFrame([(3,)], "x INT")})
    assert [r.x for r in table.read("table").collect()] == [3]
    assert [c.version for c in table.commits()] == [1, 2, 3]


def test_watermark_drops_rows_behind_it(spark, scratch):
    # Made-up arrivals, one file per micro-batch. A late row is judged against the
    # watermark of the batch before it, so the old row comes two files after the
    # event times that moved the watermark past it.
    arrivals = {
        "a": [(1, 1, 4.0, "2020-01-05 10:15:00", "2020-01-05 10:20:00"), (2, 1, 3.0, "2020-01-05 11:05:00", "2020-01-05 11:06:00")],
        "b": [(3, 2, 5.0, "2020-01-05 12:30:00", "2020-01-05 12:31:00")],
        "c": [(4, 2, 2.0, "2020-01-03 09:00:00", "2020-01-05 12:40:00"), (5, 3, 1.0, "2020-01-05 12:45:00", "2020-01-05 12:50:00")],
    }
    for name, rows in arrivals.items():
        df = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at STRING, loaded_at STRING")
        df.select("user_id", "movie_id", "rating", F.col("rated_at").cast("timestamp"), F.col("loaded_at").cast("timestamp")) \
            .coalesce(1).write.parquet(f"{scratch}/arrivals/{name}")
        time.sleep(1.1)
    got = jobs.windowed_counts_with_watermark(spark, f"{scratch}/arrivals/*", f"{scratch}/wm", watermark="1 day")
    hours = {r.window_start.strftime("%d %H"): r.n_rows for r in got.collect()}
    assert hours == {"05 10": 1, "05 11": 1, "05 12": 2}
    jobs.run_streaming_hourly_counts(spark, f"{scratch}/arrivals/*", f"{scratch}/ck2", f"{scratch}/all", max_files_per_trigger=1)
    kept = {r.window_start.strftime("%d %H"): r.n_rows for r in jobs.streaming_hourly_results(spark, f"{scratch}/all").collect()}
    assert kept == {"05 10": 1, "05 11": 1, "05 12": 2, "03 09": 1}


def test_streaming_enrich_reads_employee_text(spark, scratch):
    # Made-up employee records as comma-separated text, one file per arrival.
    import os

    os.makedirs(f"{scratch}/emp")
    with open(f"{scratch}/emp/a.csv", "w") as fh:
        fh.write("1,1980-01-01,Ana,O'Neil,F,2001-01-01,d1\n2,1981-02-02, Bo ,Lind,M,2002-02-02,d9\n")
    with open(f"{scratch}/emp/b.csv", "w") as fh:
        fh.write("3,1982-03-03,Cy,Ng,M,2003-03-03\n")
    lookup = spark.createDataFrame([("d1", "Design")], "dept_no STRING, dept_name STRING")
    jobs.run_streaming_enrich(spark, f"{scratch}/emp", lookup, f"{scratch}/out", fmt="csv", max_files_per_trigger=1)
    got = sorted(tuple(r) for r in jobs.streaming_enriched(spark, f"{scratch}/out").collect())
    assert got == [("1", "d1", "Ana", "F", "Design"), ("2", "d9", " Bo ", "M", "Not Found")]
    assert [tuple(r.reasons) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == [("missing_dept_no",)]
