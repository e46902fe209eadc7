"""Removal of repeated passages against brute force, on texts made up here."""

import random

from sparktally.llm import repeats

SCHEMA = "doc_id long, text string, source string, k int, mark int, row int, without_repeats int"


def expected(rows, window):
    """For each row: its words, less those under a window that a smaller key holds, too."""
    texts = [(k, (t or "").encode().split()) for k, t in rows]
    first = {}
    for k, words in texts:
        for i in range(len(words) - window + 1 if k is not None else 0):
            w = tuple(words[i : i + window])
            first[w] = min(k, first.get(w, k))
    result = []
    for k, words in texts:
        gone = {i + j for i in range(len(words) - window + 1 if k is not None else 0) if first[tuple(words[i : i + window])] < k for j in range(window)}
        result.append((k, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(result, key=str)


def cleaned(spark, rows, window=13):
    docs = spark.createDataFrame([(k, t, "s", i, i, i, i) for i, (k, t) in enumerate(rows)], SCHEMA)
    found = repeats.remove_repeats(docs, window)
    assert found.columns == SCHEMA.replace(",", "").split()[::2]
    got = found.collect()
    assert sorted((r["k"], r["mark"], r["row"]) for r in got) == [(i, i, i) for i in range(len(rows))]
    return sorted(((r["doc_id"], *r["without_repeats"]) for r in got), key=str)


def test_copies_excerpts_and_edits_match_brute_force(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") if rng.random() < 0.5 else f"w{rng.randrange(300)}"
    pool = [[word() for _ in range(rng.randrange(10, 90))] for _ in range(12)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randrange(1, 5)):
            part = list(rng.choice(pool)) if rng.random() < 0.6 else [word() for _ in range(rng.randrange(40))]
            if part and rng.random() < 0.4:
                part[rng.randrange(len(part))] = "edited"
            cut = rng.randrange(0, 8)
            words += part[cut:]
        rows.append((rng.randrange(1000), rng.choice((" ", "\n ", "\t")).join(words)))
    for window in (8, 13):
        assert cleaned(spark, rows, window) == expected(rows, window)


def test_odd_rows(spark):
    long = " ".join(f"x{i % 977}" for i in range(60_000))
    passage = " ".join("abcdefghijklmnop")
    rows = [
        (5, passage), (5, passage), (5, "other start " + passage), (7, passage + "   tail"), (None, passage), (3, None), (2, ""), (9, "short"),
        (11, long), (12, "before " + long), (13, "é " * 40), (14, "é " * 30), (15, passage.upper()),
    ]
    assert cleaned(spark, rows) == expected(rows, 13)
    assert cleaned(spark, [(1, passage)]) == expected([(1, passage)], 13)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(empty).count() == 0
