"""File-to-file jobs, text readers, and the shuffle paths taken when a side is too big to broadcast."""

import os

from pyspark.sql import functions as F

from sparktally.plans import  text
from sparktally.sources.tables import read_ratings_csv, read_table, read_text_lines, table_path
from sparktally.sources.text_files import list_data_files


def lines_in(spark, folder):
    return [r.value for r in spark.read.text(folder).collect()]


def test_text_jobs_write_their_outputs(spark, odd, scratch):
    docs, tallies = table_path(odd, "doc_lines"), table_path(odd, "tally_lines")
    text.run_word_count(spark, docs, f"{scratch}/wc")
    assert sorted(lines_in(spark, f"{scratch}/wc")) == sorted(
        f"{r.word}\t{r.n}" for r in text.word_count(spark, odd).collect()
    )
    text.run_word_count_sorted(spark, docs, f"{scratch}/sorted")
    parts = sorted(p for p in os.listdir(f"{scratch}/sorted") if p.startswith("part-"))
    written = [ln for p in parts for ln in open(f"{scratch}/sorted/{p}", encoding="utf-8").read().split("\n")[:-1]]
    expected = [f"{r.n}\t{r.word}" for r in text.word_count_sorted(spark, odd).orderBy("position").collect()]
    assert written == expected
    text.run_word_count_sorted(spark, docs, f"{scratch}/one", single_file=True)
    parts = [p for p in os.listdir(f"{scratch}/one") if p.startswith("part-")]
    assert len(parts) == 1
    assert open(f"{scratch}/one/{parts[0]}", encoding="utf-8").read().split("\n")[:-1] == expected
    text.run_merge_tally_files(spark, tallies, f"{scratch}/merged", f"{scratch}/bad")
    assert len(lines_in(spark, f"{scratch}/merged")) == text.merge_tally_files(spark, odd).count()
    bad = spark.read.parquet(f"{scratch}/bad")
    assert bad.count() + text.parse_tallies(read_table(spark, odd, "tally_lines"))[0].count() == read_table(
        spark, odd, "tally_lines"
    ).count()


def test_text_readers(spark, scratch):
    # Made-up ratings in the comma-separated text format, with a repeated header.
    with open(f"{scratch}/r.csv", "w") as fh:
        fh.write("userId,movieId,rating,timestamp\n51,7,2.5,1500000000\nuserId,movieId,rating,timestamp\n52,9,many,1500000060\n")
    rows = read_ratings_csv(spark, f"{scratch}/r.csv").orderBy("user_id").collect()
    assert [(r.user_id, r.movie_id, r.rating) for r in rows] == [(51, 7, 2.5), (52, 9, None)]
    assert rows[0].rated_at is not None and rows[0].loaded_at is not None
    lines = read_text_lines(spark, f"{scratch}/r.csv").collect()
    assert len(lines) == 4 and len({r.line_id for r in lines}) == 4
    files = list_data_files(spark, scratch).collect()
    assert any(r.path.endswith("r.csv") and r.length > 0 for r in files)
