"""Periodic runs against brute force, on texts made up here."""

import random

from sparktally.llm import periods

SCHEMA = "doc_id long, text string, row int, kept int, found int, runs int, periodic int"


def brute(words):
    """All maximal runs by trying every period; a multiple of a smaller period doesn't count."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(6, 4 * q):
                part = words[i : i + length]
                if not any(q % d == 0 and part[d:] == part[:-d] for d in range(1, q)):
                    found.append((i, q, length))
            i = j + 1
    gone = {w for s, q, length in found for w in range(s + q, s + length)}
    return sorted(found), " ".join(w for i, w in enumerate(words) if i not in gone)


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, i, i, i, i, i) for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r for r in periods.find_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        runs, left = brute((text or "").split())
        assert ([tuple(r) for r in got[i]["periodic"]["runs"]], got[i]["periodic"]["text"]) == (runs, left), (i, text and text[:200])
        assert got[i]["row"] == got[i]["kept"] == got[i]["found"] == got[i]["runs"] == i


def test_random_texts_with_few_words_match_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(400):
        words = []
        while rng.random() < 0.8:
            unit = [rng.choice("ab") if rng.random() < 0.7 else rng.choice("cdefg") for _ in range(rng.choice((1, 1, 2, 3, 4, 5, 7, 8, 9, 16, 31)))]
            words += (unit * rng.randrange(1, 9))[: rng.randrange(1, 150)]
        texts.append(" ".join(words))
    check(spark, texts)


def test_odd_texts(spark, monkeypatch):
    unit = [f"w{i}" for i in range(700)]
    long = ["start"] + unit * 5 + unit[:13] + ["end"]
    check(spark, [None, "", " \n ", "a", "a a a a a", "a a a a a a", "b b b b b b", " ".join(long), "x y " * 3000, "x y " * 3000, "one two three"])
    assert periods.find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
