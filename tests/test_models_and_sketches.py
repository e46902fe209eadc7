"""Queries without a single exact answer, checked against brute force, bounds or held-out error."""

import itertools
import math
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from sparktally.plans import movies, text
from sparktally.sources.tables import read_table

from .oracle import duck

LATEST = movies.LATEST_RATING_PER_USER_MOVIE_SQL


def _exact_neighbours(current, k=10):
    """{(movie, rank): (neighbour, common raters)} from fractions, so equal similarities are equal."""
    by_user = defaultdict(list)
    for r in current.collect():
        by_user[r.user_id].append((r.movie_id, int(r.rating * 2)))
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for items in by_user.values():
        for (a, x), (b, y) in itertools.permutations(items, 2):
            s = sums[a, b]
            for i, value in enumerate((x * y, x * x, y * y, 1)):
                s[i] += value
    found = defaultdict(list)
    for (a, b), (dot, sq_a, sq_b, n) in sums.items():
        if n >= 2:
            found[a].append((-Fraction(dot * dot, sq_a * sq_b), b, n))
    return {(a, i): (b, n) for a, rows in found.items() for i, (_, b, n) in enumerate(sorted(rows)[:k], 1)}


def test_approx_distinct_words_within_five_percent(spark, sf001):
    est = text.approx_distinct_words(spark, sf001).first()[0]
    exact = text.word_count(spark, sf001).count()
    assert abs(est - exact) <= 0.05 * exact


def test_approx_top_words_rules(spark, sf001):
    got = {r.word: r.n_est for r in text.approx_top_words(spark, sf001).collect()}
    exact = {r.word: r.n for r in text.word_count(spark, sf001).collect()}
    total = sum(exact.values())
    assert len(got) <= 100
    for w, n in exact.items():
        if n > 0.005 * total:
            assert w in got
    for w, n_est in got.items():
        assert abs(n_est - exact[w]) <= 0.001 * total
        assert exact[w] >= 0.001 * total


def test_ingested_files_round_trip(spark, sf001, scratch):
    from sparktally.sources.text_files import ingest_text_files

    lines = read_table(spark, sf001, "doc_lines").toPandas().sort_values(["file_path", "line_no"])
    folder = f"{scratch}/corpus"
    import os

    for path, group in lines.groupby("file_path"):
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in group["line"]))
    table = f"{scratch}/table"
    ingest_text_files(spark, folder, table)
    got = ingest_text_files(spark, folder, table).toPandas()  # a rerun replaces, not appends
    expected = []
    for path, group in lines.groupby("file_path"):
        content = "".join(line + "\n" for line in group["line"])
        expected += [(path, piece) for piece in content.replace("\r\n", "\n").replace("\r", "\n").split("\n")[:-1]]
    assert sorted(map(tuple, got[["file_path", "line"]].values.tolist())) == sorted(expected)
