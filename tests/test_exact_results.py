"""Results that must not depend on partitions, rounding, replays or file names."""

from fractions import Fraction

from pyspark.sql import functions as F

from sparktally.functions.ratings import exact_sum, mean_of
from sparktally.plans import movies, text
from sparktally.sources.text_files import read_text_files
from sparktally.streaming.publish import board_writer, latest_batch


def test_means_are_rounded_once(spark):
    # Made-up ratings, off the half-step scale too.
    groups = {1: [3.3], 2: [3.3] * 3, 3: [0.1, 0.2], 4: [4.5, 3.0, 2.5], 5: [1.1] * 7, 6: [2.7, 3.3, 4.9]}
    rows = spark.createDataFrame([(k, r) for k, v in groups.items() for r in v], "k int, rating double")
    means = rows.groupBy("k").agg(exact_sum().alias("s"), F.count("rating").alias("n")).select("k", mean_of("s", "n").alias("m"))
    exact = {k: float(sum(Fraction(str(r)) for r in v) / len(v)) for k, v in groups.items()}
    assert {r.k: r.m for r in means.collect()} == exact


def test_a_board_published_twice_has_each_rank_once(spark, scratch):
    board = spark.createDataFrame([(1, 4.5), (2, 4.0)], "rank int, avg_rating double")
    write = board_writer(f"{scratch}/board")
    for batch in (2, 3, 3):
        write(board, batch)
    found = latest_batch(spark, f"{scratch}/board", "rank int, avg_rating double, batch_id long")
    assert sorted(r["rank"] for r in found.collect()) == [1, 2]


def test_files_keep_their_names(spark, tmp_path):
    folder = tmp_path / "a folder+100%"
    (folder / "d x").mkdir(parents=True)
    (folder / "d x" / "a é+b%20.txt").write_text("one\ntwo\n")
    found = read_text_files(spark, str(folder)).collect()
    assert sorted(tuple(r) for r in found) == [("d x/a é+b%20.txt", "one"), ("d x/a é+b%20.txt", "two")]


def test_jobs_read_plain_text_and_csv(spark, scratch, tmp_path):
    # Made-up text and ratings.
    (tmp_path / "words.txt").write_text("salt and smoke\nsalt\n")
    text.run_word_count(spark, str(tmp_path / "words.txt"), f"{scratch}/counts", "text")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/counts").collect()) == ["and\t1", "salt\t2", "smoke\t1"]
    (tmp_path / "movies.csv").write_text('movieId,title,genres\n61,"Tides, The (1971)",Drama\n62,Low Sun (1990),Drama\n')
    (tmp_path / "ratings.csv").write_text("userId,movieId,rating,timestamp\n1,61,2.0,1500000000\n2,62,4.5,1500000000\n3,61,3.0,1500000000\n")
    movies.run_top_rated_from_csv(spark, str(tmp_path / "movies.csv"), str(tmp_path / "ratings.csv"), f"{scratch}/stage", f"{scratch}/top")
    assert [r.value for r in spark.read.text(f"{scratch}/top").collect()] == ["Low Sun (1990)\t4.5", "Tides, The (1971)\t2.5"]
