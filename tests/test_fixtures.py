"""Small hand-built cases of tokens, word counts, tallies, joins, ratings and text output.

All rows here are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F
from sparktally.operators.ordering import positions, top_k
from sparktally.plans import employees, movies, text
from sparktally.sources.sinks import write_tsv
from sparktally.sources.versioned import VersionedTable

DOC = "line_id BIGINT, file_path STRING, line_no BIGINT, line STRING"


def lines_df(spark, *lines):
    return spark.createDataFrame([(i, "f.txt", i, s) for i, s in enumerate(lines, 1)], DOC)


def as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


# ---- tokens and word counts ------------------------------------------------------------

def test_tokens_in_order(spark):
    got = text.token_positions(lines_df(spark, "rain on tin and rain on slate")).orderBy("position")
    assert [r.token for r in got.collect()] == ["rain", "on", "tin", "and", "rain", "on", "slate"]


def test_repeated_words_add_up(spark):
    assert as_dict(text.count_words(lines_df(spark, "rain on tin and rain", "rain on")), "word", "n") == {
        "rain": 3, "on": 2, "tin": 1, "and": 1,
    }


def test_case_punctuation_blank_and_null_lines(spark):
    df = lines_df(spark, " Dog\tdog  DOG. ", "", "   ", None)
    assert as_dict(text.count_words(df), "word", "n") == {"dog": 2, "dog.": 1}


def test_only_five_separators_split_tokens(spark):
    df = lines_df(spark, "a\x0bb", "c d", "e　f", "g\fh\ri\nj")
    assert sorted(as_dict(text.count_words(df), "word", "n")) == ["a\x0bb", "c d", "e　f", "g", "h", "i", "j"]


def test_token_classes(spark):
    row = text.token_class_totals(lines_df(spark, "seven tall ships")).first()
    assert (row.n_tokens, row.with_special, row.without_special) == (3, 0, 3)
    row = text.token_class_totals(lines_df(spark, "_ 42 naïve 007 x9 ok")).first()
    assert (row.with_special, row.without_special) == (2, 4)


def test_special_flag(spark):
    df = lines_df(spark, "abc1 é a_b")
    flags = as_dict(text.count_words(df).withColumn("s", F.col("word").rlike("[^a-z0-9]")), "word", "s")
    assert flags == {"abc1": False, "é": True, "a_b": True}


def test_counters_reported_with_the_run(spark, scratch):
    src = f"{scratch}/lines"
    lines_df(spark, "north north east;").write.parquet(src)
    counters = text.run_word_count_with_counters(spark, src, f"{scratch}/out")
    assert counters == {"with_special": 1, "without_special": 2}
    written = sorted(r.value for r in spark.read.text(f"{scratch}/out").collect())
    assert written == ["east;\t1", "north\t2"]
    with pytest.raises(Exception):
        text.run_word_count_with_counters(spark, src, f"{scratch}/out")


# ---- tallies ----------------------------------------------------------------------------

TALLY = "line_id BIGINT, file_path STRING, line STRING"


def tally_df(spark, *lines):
    return spark.createDataFrame([(i, "t", s) for i, s in enumerate(lines, 1)], TALLY)


def test_first_tab_split(spark):
    valid, bad = text.parse_tallies(tally_df(spark, "b\t2\t3", "c", "d\t 7 ", "e\t+8", "f\t99999999999999999999", ""))
    assert as_dict(valid, "word", "n") == {"d": 7, "e": 8}
    assert as_dict(bad, "line_id", "reason") == {
        1: "extra_field", 2: "no_tab", 5: "out_of_range", 6: "empty_line",
    }


def test_sort_word_count_writes_ordered_lines(spark, scratch):
    src = f"{scratch}/in.txt"
    with open(src, "w") as fh:
        fh.write("a\t10\nc\t9\nb\t9\na\tx\n")
    text.run_sort_word_count(spark, src, f"{scratch}/out", f"{scratch}/bad")
    parts = sorted(p for p in os.listdir(f"{scratch}/out") if p.startswith("part-"))
    lines = [ln for p in parts for ln in open(f"{scratch}/out/{p}").read().splitlines()]
    assert lines == ["9\tb", "9\tc", "10\ta"]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/bad").collect()] == ["not_a_number"]


def test_merge_total_beyond_64_bits_fails(spark):
    valid, _ = text.parse_tallies(tally_df(spark, "w\t9223372036854775807", "w\t1"))
    with pytest.raises(Exception):
        text.merge_tallies(valid).collect()


def test_tsv_sink_keeps_empty_fields_and_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([("2", None, "z")], "a STRING, b STRING, c STRING")
    write_tsv(df, ["a", "b", "c"], f"{scratch}/o")
    assert [r.value for r in spark.read.text(f"{scratch}/o").collect()] == ["2\t\tz"]
    with pytest.raises(Exception):
        write_tsv(df, ["a", "b", "c"], f"{scratch}/o")


def test_composite_key_order_is_text_order(spark):
    pairs = spark.createDataFrame([("d2", "a"), ("d1", "b"), ("d10", "a"), ("d1", "a")], "dept_no STRING, emp_no STRING")
    got = positions(pairs, ["dept_no", "emp_no"]).orderBy("position")
    assert [(r.dept_no, r.emp_no) for r in got.collect()] == [("d1", "a"), ("d1", "b"), ("d10", "a"), ("d2", "a")]


def test_positions_restart_per_group_and_stay_gapless(spark):
    rows = spark.createDataFrame([(g, v) for g in ("x", "y") for v in range(500)], "g STRING, v INT").repartition(7)
    got = positions(rows, ["v"], groups=["g"]).collect()
    for g in ("x", "y"):
        assert sorted((r.v, r.position) for r in got if r.g == g) == [(v, v + 1) for v in range(500)]


# ---- employee joins ---------------------------------------------------------------------

EMP_LINES = [
    "1,1980-01-01,Ana,Ruiz,F,2001-01-01,d1",
    "1,1980-01-01,Ann,Ruiz,F,2001-01-01,d1",
    "1,1980-01-01,Ana,Ruiz,F,2005-01-01,d2",
    "2,1981-02-02,Bo,Lind,M,2002-02-02,d9",
]
DEPT_LINES = ["d1,Design", "d2,Support", "d3,Legal"]


def write_lines(path, lines):
    with open(path, "w") as fh:
        fh.write("".join(ln + "\n" for ln in lines))


def read_rows(spark, folder):
    return sorted(tuple(r.value.split("\t")) for r in spark.read.text(folder).collect())


@pytest.mark.parametrize("extra_dept", [False, True])
def test_three_enrichments(spark, scratch, extra_dept):
    write_lines(f"{scratch}/emp.csv", EMP_LINES)
    write_lines(f"{scratch}/dept.txt", DEPT_LINES + (["d1,Brand"] if extra_dept else []))
    employees.run_enrich_by_lookup(spark, f"{scratch}/emp.csv", f"{scratch}/q4", f"{scratch}/bad4", f"{scratch}/dept.txt")
    employees.run_enrich_deduplicated(spark, f"{scratch}/emp.csv", f"{scratch}/dept.txt", f"{scratch}/q5", f"{scratch}/bad5")
    employees.run_enrich_by_merge(spark, f"{scratch}/emp.csv", f"{scratch}/dept.txt", f"{scratch}/q6")
    d1 = "Brand" if extra_dept else "Design"
    assert read_rows(spark, f"{scratch}/q4") == sorted([
        ("1", "Ana", "F", d1), ("1", "Ann", "F", d1), ("1", "Ana", "F", "Support"), ("2", "Bo", "M", "Not Found"),
    ])
    assert read_rows(spark, f"{scratch}/q5") == sorted([
        ("1", "Ann", "F", "Design"), ("1", "Ana", "F", "Support"), ("2", "Bo", "M", ""),
    ])
    q6 = [("1", "Ana", "F", "Design"), ("1", "Ann", "F", "Design"), ("1", "Ana", "F", "Support")]
    if extra_dept:
        q6 += [("1", "Ana", "F", "Brand"), ("1", "Ann", "F", "Brand")]
    assert read_rows(spark, f"{scratch}/q6") == sorted(q6)


def test_missing_key_fields_are_quarantined(spark, scratch):
    write_lines(f"{scratch}/emp.csv", EMP_LINES + ["3,1990-01-01,Cy,Ng,M,2010-01-01", ",1990-01-01,Di,Ng,F,2010-01-01,d1"])
    write_lines(f"{scratch}/dept.txt", DEPT_LINES)
    employees.run_enrich_by_lookup(
        spark, f"{scratch}/emp.csv", f"{scratch}/out", f"{scratch}/bad", f"{scratch}/dept.txt"
    )
    bad = spark.read.parquet(f"{scratch}/bad").collect()
    assert sorted(tuple(r.reasons) for r in bad) == [("missing_dept_no",), ("missing_emp_no",)]
    assert len(read_rows(spark, f"{scratch}/out")) == 4


# ---- movies and ratings -----------------------------------------------------------------

MOVIE = "line_id BIGINT, file_path STRING, line_no BIGINT, line STRING"
RATING = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, loaded_at TIMESTAMP"


def movie_df(spark, *lines):
    return spark.createDataFrame([(i, "m.csv", i, s) for i, s in enumerate(lines, 1)], MOVIE)


def ratings_df(spark, pairs):
    ts = F.lit("2020-01-01 00:00:00").cast("timestamp")
    rows = spark.createDataFrame([(u, m, r) for u, (m, r) in enumerate(pairs, 1)], "user_id BIGINT, movie_id BIGINT, rating DOUBLE")
    return rows.withColumn("rated_at", ts).withColumn("loaded_at", ts)


def test_two_movies_rank_by_their_means(spark):
    cat = movies.catalogue(movie_df(
        spark, "movieId,title,genres", "31,Harbour Lights (1962),Drama", "32,The Ninth Kite (1988),Comedy|Mystery",
    ))
    avg = movies.movie_averages(cat, ratings_df(spark, [(31, 5.0), (31, 2.5), (32, 1.0), (32, 2.5), (32, 4.0)]))
    assert as_dict(avg, "title", "avg_rating") == {"Harbour Lights (1962)": 3.75, "The Ninth Kite (1988)": 2.5}
    board = movies.best_distinct_averages(avg).orderBy("rank")
    assert [r.title for r in board.collect()] == ["Harbour Lights (1962)", "The Ninth Kite (1988)"]


CATALOGUE = [
    "movieId,title,genres", "9,Nine,Drama", "10,Ten,Drama", '11,"Long Road, The (2001)",Drama',
    "movieId,title,genres", "12,Unrated,Drama\r", "", "x12,Bad id,Drama", '13,"Open quote,Drama',
    "14,Two fields", "15.0,Float id,Drama", '16,"Say ""hi""",Comedy',
]
RATED = [(9, 5.0), (10, 5.0), (11, 3.0), (11, 4.0), (99, 4.5)]


def test_catalogue_parsing_and_quarantine(spark):
    valid, bad = movies.parse_catalogue_lines(movie_df(spark, *CATALOGUE))
    titles = as_dict(movies.catalogue_from(valid), "movie_id", "title")
    assert titles == {9: "Nine", 10: "Ten", 11: "Long Road, The (2001)", 12: "Unrated", 16: 'Say "hi"'}
    assert sorted(r.line_id for r in bad.collect()) == [8, 9, 10, 11]


def test_averages_ties_and_distinct_scores(spark):
    cat = movies.catalogue(movie_df(spark, *CATALOGUE))
    avg = movies.movie_averages(cat, ratings_df(spark, RATED))
    got = as_dict(avg, "title", "avg_rating")
    assert got == {"Nine": 5.0, "Ten": 5.0, "Long Road, The (2001)": 3.5, "Unrated": 0.0, 'Say "hi"': 0.0}
    board = movies.best_distinct_averages(avg, 2).orderBy("rank").collect()
    assert [(r.title, r.avg_rating) for r in board] == [("Nine", 5.0), ("Long Road, The (2001)", 3.5)]
    ties = top_k(avg, 2, [F.col("avg_rating").desc(), F.col("movie_id").cast("string").desc()]).collect()
    assert sorted(r.title for r in ties) == ["Nine", "Ten"]


def test_top_k_distinct_descends_numerically(spark):
    scores = spark.createDataFrame([(i, f"m{i}", float(i)) for i in range(1, 36)], "movie_id BIGINT, title STRING, avg_rating DOUBLE")
    board = movies.best_distinct_averages(scores).orderBy("rank").collect()
    assert [r.avg_rating for r in board] == [float(i) for i in range(35, 5, -1)]


def test_top_rated_stages_once_and_refuses_existing_output(spark, scratch):
    movie_df(spark, *CATALOGUE).write.parquet(f"{scratch}/movies")
    ratings_df(spark, RATED).write.parquet(f"{scratch}/ratings")
    args = (spark, f"{scratch}/movies", f"{scratch}/ratings", f"{scratch}/staging")
    movies.run_top_rated(*args, f"{scratch}/out1", k=2)
    movies.run_top_rated(*args, f"{scratch}/out2", k=2)
    assert len(VersionedTable(spark, f"{scratch}/staging").commits()) == 1
    assert [r.value for r in spark.read.text(f"{scratch}/out2").collect()] == ["Nine\t5.0", "Long Road, The (2001)\t3.5"]
    with pytest.raises(Exception):
        movies.run_top_rated(*args, f"{scratch}/out2", k=2)


def test_carriage_returns_are_not_line_ends_inside_values(spark):
    valid, bad = text.parse_tallies(tally_df(spark, "w\t5\r", "v\t6"))
    assert as_dict(valid, "word", "n") == {"v": 6}
    assert [r.reason for r in bad.collect()] == ["not_a_number"]
    lines = movie_df(spark, "17,Plain (1999),Drama\r\r", '18,Title,"Drama"\r\r', "19,Film (1999)\r,Drama")
    valid, bad = movies.parse_catalogue_lines(lines)
    assert {r.movie_id: r.genres for r in valid.collect()} == {17: "Drama\r", 19: "Drama"}
    assert [r.line_id for r in bad.collect()] == [2]
    from sparktally.functions.movies import release_year

    years = {r.movie_id: r.y for r in valid.select("movie_id", release_year("title").alias("y")).collect()}
    assert years == {17: 1999, 19: None}


def test_work_root_fallback_only_for_local_sessions():
    from sparktally import session

    class Conf(dict):
        def get(self, key, default=None):
            return super().get(key, default)

        def set(self, key, value):
            self[key] = value

    class Fake:
        def __init__(self, master, conf):
            self.conf = Conf(conf)
            self.sparkContext = type("SC", (), {"master": master})()

    assert session.work_root(Fake("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ck/"})) == "hdfs:///shared/ck"
    local = Fake("local[4]", {})
    root = session.work_root(local)
    assert os.path.isdir(root) and session.work_root(local) == root
    with pytest.raises(RuntimeError):
        session.work_root(Fake("yarn", {}))


def test_department_lookup_keeps_the_last_line_across_files(spark, scratch):
    from sparktally.sources.tables import read_department_text

    os.makedirs(f"{scratch}/dept")
    write_lines(f"{scratch}/dept/a.txt", ["d1,Design", "d2,Support", "d1,Brand", "d3,"])
    write_lines(f"{scratch}/dept/b.txt", ["d2,Help Desk", ""])
    lookup = employees.department_lookup(read_department_text(spark, f"{scratch}/dept"), order="line_key")
    assert as_dict(lookup, "dept_no", "dept_name") == {"d1": "Brand", "d2": "Help Desk", "d3": None}
