"""Physical plans have the shapes the jobs rely on for large inputs."""

import pytest
from pyspark.sql import functions as F

from sparktally.plans import employees, movies, text


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_enrichment_broadcasts_the_checked_lookup(spark, sf001):
    plan = executed(employees.enrich_by_lookup(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    plan = executed(movies.top_rated_per_genre(spark, sf001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("query", [text.word_count, text.document_frequency, text.token_class_counts, movies.average_rating_per_movie])
def test_no_python_and_partial_aggregation(spark, sf001, query):
    plan = executed(query(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_" in plan


def test_positions_read_the_stored_range_sort(spark, sf001):
    plan = executed(text.word_count_sorted(spark, sf001))
    assert "rangepartitioning" not in plan and "FileScan parquet" in plan


def test_latest_ratings_use_hash_aggregation(spark, sf001):
    plan = executed(movies.latest_rating_per_user_movie(spark, sf001))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_merge_strategy_sort_merges(spark, sf001):
    from sparktally.sources.tables import read_table

    emp = read_table(spark, sf001, "employees")
    dept = read_table(spark, sf001, "departments")
    plan = executed(employees.enrich_pairs(emp, dept, strategy="merge"))
    assert "SortMergeJoin" in plan


def test_positions_split_a_hot_group_of_identical_rows(spark):
    rows = spark.createDataFrame([(1, "w")] * 3000 + [(i, f"x{i}") for i in range(30)], "n INT, word STRING")
    from sparktally.operators.ordering import positions, range_sorted

    # Tiny data would be coalesced into one partition; keep the range partitions visible.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = positions(rows, ["n", "word"])
        assert sorted(r.position for r in ranked.collect()) == list(range(1, 3031))
        sizes = range_sorted(rows, ["n", "word"]).groupBy("_pid").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 1 and max(r["count"] for r in sizes) < 3000
