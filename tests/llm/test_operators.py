"""Every operator on small rows built here (all made up), against brute force, round trips or held-out rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparktally.llm import chat, decontamination, licenses, mixing, nearest, quality, sharding, simhash, toxicity, warc
from sparktally.session import materialize

DOCS = "doc_id long, text string, source string, shard int, _row int, score double"
ODD = [(1, None, None, 9, 1, 0.5), (2, "", "a", 9, 1, 0.5), (3, "same words here", "a", None, None, None), (4, "same words here", "b", 9, 1, 0.5),
       (4, "same words here", "b", 9, 1, 0.5), (None, "no id", "b", 9, 1, 0.5), (7, "long " * 60_000, "b", 9, 1, 0.5)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, DOCS)


def words(rng, n, size=4000):
    return " ".join(f"w{rng.randrange(size)}x" for _ in range(n))


def test_shards_are_gapless_and_growth_only_fills_the_new_one(spark, odd_docs):
    docs = spark.range(5000).withColumnRenamed("id", "doc_id")
    placed = sharding.assign_shards(docs).toPandas()
    more = sharding.with_shard(docs, "now", sharding.grown(sharding.TREE, "new")).toPandas().set_index("doc_id")["now"]
    sizes = placed.groupby("shard")["slot"].agg(["min", "max", "count", "nunique"])
    assert set(placed["shard"]) == set(range(24)) and (sizes["min"] == 0).all()
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    moved = placed[placed["shard"].to_numpy() != more[placed["doc_id"]].to_numpy()]
    assert set(more[moved["doc_id"]]) == {24} and 0.02 < len(moved) / 5000 < 0.06
    assert sharding.assign_shards(odd_docs).count() == len(ODD) and sharding.assign_shards(odd_docs.limit(0)).count() == 0


def test_a_changed_weight_moves_rows_only_through_its_subtree(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    tree = {"a": {"r": {0: 1.0, 1: 1.0}}, "b": {"r": {2: 1.0, 3: 1.0}, "s": {4: 1.0}}}
    heavier = {"a": {"r": {0: 3.0, 1: 1.0}}, "b": tree["b"]}
    both = sharding.with_shard(sharding.with_shard(docs, "x", tree), "y", heavier).toPandas()
    moved = both[both["x"] != both["y"]]
    assert len(moved) and moved["y"].isin([0, 1]).all()


@pytest.mark.parametrize("weights", [
    {"a": 2 / 3, "b": 1 / 3}, {"a": 0.7, "b": 0.2999, "c": 0.0001}, {"a": 7, "b": 3, "c": 2, "d": 1}, {s: 1 for s in "abcdefghij"}, {s: i**2 for i, s in enumerate("abcdefghijkl", 1)},
], ids=str)
def test_mixing_stays_within_a_block_of_every_target(spark, weights):
    turns, total, slots = mixing.pairings({f"={s}": w for s, w in weights.items()}), sum(weights.values()), 40_000
    rows = [(s, [tuple(map(str, t[:2])) + (t[2],) for t in ts]) for s, ts in turns.items()]
    sources = spark.createDataFrame(rows, "source string, turns array<struct<whole:string,own:string,first:boolean>>")
    sources = sources.select("source", F.col("turns").cast(mixing.TURNS).alias("turns"))
    blocks = sources.join(spark.range(slots).withColumnRenamed("id", "block"))
    placed = blocks.select("source", mixing.slot_of(F.col("block"), F.col("turns")).alias("slot")).where(F.col("slot") < slots).toPandas().sort_values("slot")
    assert placed["slot"].tolist() == list(range(slots))
    for source, weight in weights.items():
        had = np.cumsum(placed["source"].to_numpy() == f"={source}")
        assert np.abs(had - np.arange(1, slots + 1) * weight / total).max() < mixing.HALVES


def test_mixed_rows_follow_their_weights_and_keep_their_columns(spark, odd_docs):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id % 4 = 0, 'a', if(id % 4 = 3, 'rest', 'b')) as source")
    order = mixing.mix_sources(docs, {"a": 2, "b": 1}).orderBy("mix_slot", "mix_place").toPandas()["source"].to_numpy()[:1500]
    assert np.abs(np.cumsum(order == "a") - np.arange(1, 1501) * 2 / 3).max() < 8 and not (order == "rest").any()
    mixed = mixing.mix_sources(odd_docs, block_rows=2)
    places = [(r["mix_slot"], r["mix_place"]) for r in mixed.collect()]
    assert len(places) == len(set(places)) == len(ODD)
    assert mixing.in_mixed_order(odd_docs).columns == odd_docs.columns and mixing.mix_sources(odd_docs.limit(0)).count() == 0


def test_no_column_of_the_input_is_harmed(spark):
    """Names that the operators could use themselves come back with their values."""
    names = ["_place", "_bucket", "_before", "_hash", "_row", "_source", "_quality", "place", "bucket", "before", "group", "rows", "hash", "row", "kept", "key", "file", "row_index", "turns", "score", "order_0", "bytes", "label"]
    prose = [("a plain sentence about the weather and the town " * 3) + str(i) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "ab"[i % 2], *[i * 100 + j for j in range(len(names))]) for i, t in enumerate(prose)], "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    want = sorted(tuple(r) for r in docs.collect())
    for change in (lambda d: corpus_pipeline.shard(spark, materialize(d), ""), sharding.assign_shards, mixing.mix_sources, mixing.in_mixed_order, lambda d: quality.keep_good(d, labels)):
        assert sorted(tuple(r) for r in change(docs).select(docs.columns).collect()) == want


def test_every_shard_keeps_the_mixed_order(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "concat('text ', id) as text", "if(id % 10 < 8, 'large', concat('small', id % 10)) as source")
    order = {r["doc_id"]: (r["mix_slot"], r["mix_place"]) for r in mixing.mix_sources(docs).collect()}
    stored = materialize(corpus_pipeline.mix(spark, docs, ""))
    placed = corpus_pipeline.shard(spark, stored, "").toPandas().sort_values(["shard", "slot"])
    assert len(placed) == 6000 and list(placed.columns) == [*docs.columns, "shard", "slot"]
    for _, rows in placed.groupby("shard"):
        assert rows["slot"].tolist() == list(range(len(rows)))
        assert rows["doc_id"].tolist() == sorted(rows["doc_id"], key=order.get)
    files = materialize(spark.range(0, 3000, 1, 5).withColumnRenamed("id", "doc_id"))
    lined = sharding.assign_shards_in_order(files, block_rows=100).toPandas().sort_values(["shard", "slot"])
    assert all(rows["doc_id"].is_monotonic_increasing and rows["slot"].tolist() == list(range(len(rows))) for _, rows in lined.groupby("shard"))


def test_simhash_links_equal_brute_force(spark, odd_docs):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for p in list(prints):
        for flips in range(1, 7):
            q = p
            for b in rng.sample(range(64), flips):
                q ^= 1 << b
            prints.append(q)
    signed = [int(np.uint64(p).view(np.int64)) for p in set(prints)]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    for segments in (simhash.SEGMENTS, simhash.WIDE_SEGMENTS):
        found = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4, segments)
        assert {tuple(sorted((r["a"], r["b"]))) for r in found.collect()} == want
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(odd_docs).collect()}
    assert groups[4] == 3 and groups[2] == 1 and groups[7] == 7
    assert sorted(r["doc_id"] for r in simhash.keep_one_of_each(odd_docs).where("doc_id is not null").collect()) == [1, 3, 7]
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    from sparktally.llm.components import smallest_reachable
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 4), (3, 3)], "a long, b long")
    assert {r["a"]: r["b"] for r in smallest_reachable(links).collect()} == {i: 10 for i in range(11, 61)} | {5: 4}


def test_leaks_are_found_and_clean_documents_left(spark, odd_docs):
    rng = random.Random(3)
    text = lambda n: words(rng, n, 40_000)  # most words of real text are rare, too
    items = [(i, text(18 + 8 * i)) for i in range(5)] + [(8, None), (9, "too short")]
    docs = [(i, text(300)) for i in range(120)]
    for i in range(5):
        docs.append((200 + i, f"{text(90)} {items[i][1].upper()}, {text(70)}"))
    told = items[4][1].split()
    docs.append((300, f"{text(50)} {' '.join(w if i % 4 else f'other{i}' for i, w in enumerate(told[:-5]))} {' '.join(told[-5:])}"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(200 + i, i) for i in range(5)} | {(300, 4)}
    assert decontamination.without_leaks(odd_docs, benchmark).count() == len(ODD)
    assert decontamination.find_leaks(odd_docs.limit(0), benchmark).count() == 0


def test_reworded_and_long_items_are_found(spark):
    rng = random.Random(8)
    text = lambda n: words(rng, n, 40_000)
    sizes = [*range(16, 60)] * 4 + [300, 500] * 20
    items = [(i, text(n)) for i, n in enumerate(sizes)] + [(900, " ".join(["again"] * 12 + text(8).split()))]
    docs = [(i, text(300)) for i in range(200)]
    for i, item in items:
        told = item.split()
        answer = 5 if i % 2 else 0  # words at the end that stay; without them more of the others must
        changed = 0 if len(told) > 60 else int(len(told) * (0.35 if answer else 0.2)) if i < 900 else 4
        for at in rng.sample(range(12 if i == 900 else 0, len(told) - answer), changed):
            told[at] = f"other{rng.randrange(10**6)}"
        docs.append((1000 + i, f"{text(60)} {' '.join(told)} {text(50)}"))
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1000 + i, i) for i, _ in items}


def test_common_subsequence_length():
    rng = np.random.default_rng(0)
    for _ in range(50):
        a, b = rng.integers(0, 6, rng.integers(1, 20)), rng.integers(0, 6, rng.integers(0, 20))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert decontamination.common_length(a, b) == table[-1, -1]


def test_archives_read_back(spark, scratch):
    page = "<p>line\r\n\r\nWARC/1.1\r\n</p>é" * 9
    rows = [(5, "http://x.org/a b\r\nX: y", page), (3, None, page), (9, "http://x.org", page), (4, "http://x.org", None), (6, "u", "short"), (7, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/warc")
    found = {int(r["metadata"]["fields"]["page-id"]): r for r in warc.assemble(warc.read_records(spark, f"{scratch}/warc")).collect()}
    assert set(found) == {r[0] for r in rows} and all(r["request"]["type"] == "request" for r in found.values())
    assert {k for k, r in found.items() if r["response"]["type"] == "revisit"} == {5, 9}
    assert found[5]["response"]["refers_to"] == found[3]["capture_id"] and bytes(found[3]["response"]["payload"]).decode() == page
    for k, _, html in rows:
        data = (html or "").encode()
        assert (found[k]["response"]["payload_bytes"], found[k]["response"]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())


def test_chained_and_mutual_records_are_one_capture(spark, scratch):
    # Made-up records: a chain, a pair that name each other, one that names two, one that names a missing record, one alone.
    told = [("a1", "request", []), ("a2", "response", ["a1"]), ("a3", "metadata", ["a2"]), ("b1", "request", ["b2"]), ("b2", "response", ["b1"]),
            ("c1", "response", []), ("c2", "request", []), ("c3", "metadata", ["c1", "c2"]), ("d1", "metadata", ["d0"]), ("d2", "request", ["d0"]), ("e1", "response", [])]
    text = "".join(
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\n" + "".join(f"WARC-Concurrent-To: {n}\r\n" for n in names) + "Content-Length: 2\r\n\r\nok\r\n\r\n"
        for name, kind, names in told + told[:2]
    )
    with open(f"{scratch}/made.warc", "w", newline="") as file:
        file.write(text)
    found = warc.assemble(warc.read_records(spark, scratch)).select("request.record_id", "response.record_id", "metadata.record_id").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [("a1", "a2", "a3"), ("b1", "b2", None), ("c2", "c1", "c3"), ("d2", None, "d1"), (None, "e1", None)], key=str
    )
    assert warc.assemble(spark.createDataFrame([], warc.RECORD)).count() == 0


def test_chat_events_fold_and_read_back(spark):
    hard = "\\### a: </turn>\n### b: #### \\\\ <\\/turn>"
    events = [(1, 0, 0, "user", "delta", "typo"), (1, 1, 0, "user", "edit", hard), (1, 2, 1, "assistant", "delta", "draft"), (1, 3, 1, "assistant", "regenerate", None),
              (1, 4, 1, "assistant", "delta", hard), (1, 5, 1, "assistant", "delta", "!"), (1, 6, 2, "a:b", "delta", None), (2, 0, 0, None, "delta", "x"), (3, 0, 0, "user", "unknown", "x")]
    log = spark.createDataFrame(events, "conv_id long, seq long, message_id long, role string, kind string, text string")
    shown = chat.render(chat.final_messages(log)).withColumn("turns", chat.read_turns(chat.F.col("formatted")))
    found = {r["conv_id"]: r for r in shown.collect()}
    assert [tuple(t) for t in found[1]["turns"]] == [("user", hard), ("assistant", hard + "!"), ("a:b", "")]
    assert [tuple(t) for t in found[2]["turns"]] == [("", "x")] and set(found) == {1, 2}
    (span,) = found[1]["loss"]
    learned = found[1]["formatted"][span["start"] : span["start"] + span["length"]]
    assert spark.createDataFrame([(learned,)], "t string").select(chat.unescape(chat.F.col("t"))).first()[0] == hard + "!"


def test_neighbours_equal_brute_force_on_few_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.standard_normal(8).astype(np.float32).tolist()) for i in range(300)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(40)] + [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8), (2004, [1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(table, table.where("vec_id % 50 = 0")).toPandas().sort_values(["query_id", "rank"])
    good = [(i, np.array(v, float)) for i, v in vectors if i < 2000]
    for q, v in good:
        if q % 50 == 0:
            score = {i: round(float(v @ w / np.linalg.norm(v) / np.linalg.norm(w)), 12) for i, w in good if i != q}
            assert found[found["query_id"] == q]["vec_id"].tolist() == sorted(score, key=lambda i: (-score[i], i))[:5]
    assert set(found["query_id"]) == {i for i, _ in good if i % 50 == 0}
    assert nearest.nearest_neighbours(table.limit(0), table).count() == 0


def test_lists_of_lists_find_neighbours_too(spark):
    rng = np.random.default_rng(5)
    middles = rng.standard_normal((300, 12))
    points = (middles[rng.integers(0, 300, 12_000)] + 0.4 * rng.standard_normal((12_000, 12))).astype(np.float32)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>").repartition(8)
    found = nearest.nearest_neighbours(table, table.where("vec_id % 50 = 0"), list_rows=40, sample_rows=480).toPandas()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q, rows in found.groupby("query_id"):
        likeness = unit @ unit[q]
        likeness[q] = -2
        hits += len(set(rows["vec_id"]) & set(np.argsort(-likeness)[:5].tolist()))
    assert hits >= 0.9 * 5 * 240 and len(found) == 5 * 240


def test_toxicity_chain_on_unseen_rows(spark, odd_docs):
    rng = random.Random(1)
    def rows(n):
        for i in range(n):
            kinds = rng.choice([(), (), ("vile",), ("crude",), ("vile", "crude")])
            yield " ".join([words(rng, 30, 500), *kinds]), int("vile" in kinds), int(bool(kinds))
    text, first, any_ = zip(*rows(400))
    chain = toxicity.fit_chain(text, {"vile": first, "toxic": any_})
    assert np.mean([(chain.probabilities(t) >= 0.5).tolist() == [bool(a), bool(b)] for t, a, b in rows(200)]) > 0.95
    scored = toxicity.score_toxicity(odd_docs, chain)
    assert scored.count() == len(ODD) and scored.where("toxic is null or toxic >= 0.5").count() == 0
    assert toxicity.fit_chain([], {"toxic": []}).probabilities("x")[0] < 0.01


def test_licence_places_and_labels(spark, odd_docs):
    rows = [(1, "Under the MIT License; under THE mit-license"), (2, "x Apache License, Version 2.0 and CC BY-NC"), (3, None), (4, ""), (5, "mit licensé the license"),
            (6, "This work is licensed under the GNU General Public License, version 3."), (6, "under the mit license")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in found.where("doc_id < 6").collect())
    assert got == [(1, 8, 2, 0, 4, "mit", "mit"), (2, 10, 2, 1, 7, "apache-2,cc-by-nc", "apache-2,cc-by-nc"), (3, 0, 0, None, None, "", ""), (4, 0, 0, None, None, "", ""), (5, 4, 0, None, None, "", "")]
    assert {r["labels"] for r in found.where("doc_id = 6").collect()} == {"gpl-3", "mit"}
    assert licenses.scan_licenses(odd_docs).count() == len(ODD) and licenses.scan_licenses(odd_docs.limit(0)).count() == 0


def test_licence_headers_are_found_by_their_rare_words(spark):
    """Headers as they stand in source files, with comment signs and line breaks; and texts that only share words with them."""
    headers = {
        "gpl-3": """# Frob is free software: you can redistribute it and/or modify
            # it under the terms of the GNU General Public License as published by
            # the Free Software Foundation, either version 3 of the License, or
            # (at your option) any later version.""",
        "gpl-2": """ * This file is free software; you can redistribute it and/or modify it
            * under the terms of the GNU General Public License as published by the Free
            * Software Foundation; either version 2 of the License, or
            * (at your option) any later version.""",
        "bsd": """// Copyright (c) 1999 A. Person. Redistribution and use in source and binary forms, with or
            // without modification, are permitted provided that the following conditions are met:
            // 1. Redistributions of source code must retain the above copyright notice""",
        "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "agpl-3": "<!-- you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation -->",
        "cc-by-sa": "The text is licensed under the Creative Commons Attribution-ShareAlike licence.",
    }
    rng = random.Random(4)
    rows = [(i, f"{words(rng, 50)} {text} {words(rng, 300)}") for i, text in enumerate(headers.values())]
    shared = " ".join(headers.values()).split()
    rows += [(100 + i, " ".join(rng.choice(shared) if rng.random() < 0.3 else "other" for _ in range(200))) for i in range(30)]
    rows += [(200 + i, words(rng, 200) + " the public may use this software under any version of the rules") for i in range(100)]
    found = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(headers))] == list(headers)
    assert not any(label for i, label in found.items() if i >= 100)


def test_quality_scores_tell_unseen_junk_from_prose(spark, odd_docs):
    rng = random.Random(4)
    prose = lambda: " ".join(rng.choice(["the", "river", "ran", "past", "old", "mills", "and", "quiet", "fields."]) for _ in range(80))
    junk = lambda: " | ".join(f"{rng.randrange(10**6)}$$" for _ in range(60))
    model = quality.fit([(prose(), 1) for _ in range(60)] + [(junk(), 0) for _ in range(60)])
    score = model.scorer()
    assert min(score(prose()) for _ in range(30)) > 0.5 > max(score(junk()) for _ in range(30))
    assert quality.score_quality(odd_docs, model).where("score between 0 and 1").count() == len(ODD)
    assert quality.fit([]).scorer()("anything") == 0.5


def test_quality_scores_follow_the_true_class_balance(spark):
    """Of texts that look alike, nine in ten are good; the sample holds both classes alike."""
    rng = random.Random(2)
    rows = [(i, words(rng, 40), int(i % 10 > 0)) for i in range(3000)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    model = quality.fit_documents(docs, labels, rows=100)
    scores = quality.score_quality(docs, model).agg(F.avg("score")).first()[0]
    assert abs(scores - 0.9) < 0.05
    assert quality.keep_good(docs.limit(0), labels).count() == 0
