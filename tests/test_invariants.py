"""Invariants: partition-count independence, agreement of the three joins on clean input,
counter sums, and property checks of tokens, tally parsing and positions against plain Python."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparktally.operators.ordering import attach_group_head, positions
from sparktally.plans import employees, movies, text
from sparktally.sources.tables import read_table

from .oracle import spark_rows


def test_results_do_not_depend_on_partition_count(spark, odd):
    queries = [text.document_frequency, text.word_count_sorted, employees.sort_within_groups_query,
               movies.movie_rating_summary, movies.top_rated_with_ties]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = {}
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results[parts] = [spark_rows(q(spark, odd)) for q in queries]
        assert results["3"] == results["17"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_three_joins_agree_on_clean_input(spark, sf001):
    emp = read_table(spark, sf001, "employees")
    dept = read_table(spark, sf001, "departments")
    lookup = employees.department_lookup(dept)
    single = lookup.join(dept.groupBy("dept_no").count().where("count = 1"), "dept_no", "left_semi")
    codes = single.select("dept_no")
    clean = employees.valid_employees(emp).join(codes, "dept_no", "left_semi").dropDuplicates(["emp_no", "dept_no"])
    clean_dept = dept.join(codes, "dept_no", "left_semi")
    a = employees.enrich_with_lookup(clean, employees.department_lookup(clean_dept))
    b = employees.enrich_unique(clean, clean_dept)
    c = employees.enrich_pairs(clean, clean_dept)
    assert spark_rows(a) == spark_rows(b) == spark_rows(c)


def test_counters_add_up_to_word_counts(spark, odd):
    counts = text.word_count_with_counters(spark, odd)
    totals = text.token_class_counts(spark, odd).first()
    sums = counts.agg(
        F.sum(F.when(F.col("special"), F.col("n"))).alias("s"), F.sum(F.when(~F.col("special"), F.col("n"))).alias("p")
    ).first()
    assert (sums.s, sums.p) == (totals.with_special, totals.without_special)
    assert totals.with_special + totals.without_special == totals.n_tokens


# Made-up text: letters of several scripts, separators and look-alike spaces.
ALPHABET = list("aAbBzZ09_-'.!éÉσΣςΔдД한") + [" ", "\t", "\r", "\n", "\f", "\x0b", " ", "　"]
SEP = re.compile("[ \t\n\r\f]+")


def python_words(lines):
    out = {}
    for line in lines:
        for tok in SEP.split(line or ""):
            if tok:
                w = tok.lower()
                out[w] = out.get(w, 0) + 1
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)), min_size=1, max_size=12))
def test_word_count_matches_plain_python(spark, lines):
    df = spark.createDataFrame([(i, "f", i, s) for i, s in enumerate(lines)], "line_id BIGINT, file_path STRING, line_no BIGINT, line STRING")
    got = {r.word: r.n for r in text.count_words(df).collect()}
    assert got == python_words(lines)


TALLY_ALPHABET = list("ab 01239+-\tx")


def python_tally(line):
    if "\t" not in line:
        return None
    word, value = line.split("\t", 1)
    v = value.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    n = int(v)
    return (word, n) if -(2**63) <= n < 2**63 else None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=TALLY_ALPHABET, max_size=25), min_size=1, max_size=12))
def test_tally_parsing_matches_plain_python(spark, lines):
    df = spark.createDataFrame([(i, "t", s) for i, s in enumerate(lines)], "line_id BIGINT, file_path STRING, line STRING")
    valid, bad = text.parse_tallies(df)
    got = {r.line_id: (r.word, r.n) for r in valid.collect()}
    want = {i: python_tally(s) for i, s in enumerate(lines) if python_tally(s) is not None}
    assert got == want
    assert bad.count() == len(lines) - len(want)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["g1", "g10", "g2"]), st.integers(0, 30)), min_size=1, max_size=60))
def test_positions_match_sorted_enumeration(spark, rows):
    df = spark.createDataFrame(rows, "g STRING, v INT").repartition(5)
    got = sorted((r.g, r.position, r.v) for r in positions(df, ["v"], groups=["g"]).collect())
    want = []
    for g in sorted({g for g, _ in rows}):
        for i, v in enumerate(sorted(v for gg, v in rows if gg == g), 1):
            want.append((g, i, v))
    assert got == sorted(want)


def test_group_head_repeated_many_times(spark):
    rows = spark.range(5000).select(F.lit("d1").alias("g"), F.lit(1).alias("n")).union(
        spark.createDataFrame([("d1", 2), ("d2", 7)], "g STRING, n INT")
    )
    got = attach_group_head(rows, "g", ["n"], ["n"], ["n"]).groupBy("g", "n", "head_n").count().collect()
    assert {tuple(r) for r in got} == {("d1", 1, 1, 4999), ("d1", 2, 1, 1)}
