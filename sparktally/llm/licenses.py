"""Licence scans: a positional index of licence notices, looked up by each file's rarest licence words."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

#: Characters that stand between words: all of ASCII but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SLACK = 8  # words by which a notice's parts may be shifted against each other

#: Phrases that settle a label wherever their words stand consecutively.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: The standard notices of common licences as their authors publish them: (label, mandatory key phrases, text).
NOTICES = (
    ("mit", ("permission is hereby granted free of charge", "deal in the software without restriction"), """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""),
    ("apache-2", ("apache license version 2",), """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at"""),
    ("gpl-2", ("gnu general public license", "version 2"), """
        This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License
        as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""),
    ("gpl-3", ("gnu general public license", "version 3"), """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
        as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""),
    ("lgpl", ("gnu lesser general public license",), """
        This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public
        License as published by the Free Software Foundation"""),
    ("agpl-3", ("gnu affero general public license",), """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public
        License as published by the Free Software Foundation"""),
    ("bsd", ("redistribution and use in source and binary forms",), """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and
        the following disclaimer."""),
    ("isc", ("permission to use copy modify and or distribute this software",), """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies."""),
    ("mpl-2", ("mozilla public license",), """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at"""),
    ("unlicense", ("released into the public domain",), """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
        compile, sell, or distribute this software"""),
    ("cc0", ("waived all copyright and related or neighboring rights",), """
        To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."""),
)

#: Full names by which short notices ("licensed under the ...") cite a licence.
NAMES = {
    "mit license": "mit", "apache license version 2 0": "apache-2", "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3", "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl-3",
    "mozilla public license": "mpl-2", "creative commons attribution noncommercial": "cc-by-nc", "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution 4 0 international": "cc-by",
}


def templates() -> list[tuple[str, tuple[str, ...], list[str]]]:
    """(label, key phrases, words) of every notice: the standard ones, and a short one for each name."""
    standard = [(label, keys, re.findall("[a-z0-9]+", text.lower())) for label, keys, text in NOTICES]
    return standard + [(label, (name,), f"licensed under the {name}".split()) for name, label in NAMES.items()]


def _spaced(text: Column) -> Column:
    """The words of a text in lower case, with one space before and after each."""
    # The Kelvin sign is the one other letter whose lower case is an ASCII word; it must stay apart from k.
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    return F.regexp_replace(F.concat(F.lit(" "), plain, F.lit(" ")), BETWEEN_WORDS, " ")


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _holds(spaced: Column, phrase: str) -> Column:
    return F.contains(spaced, F.lit(f" {phrase} "))


def rare_word_index(docs: DataFrame, notices: Sequence[tuple[str, tuple[str, ...], list[str]]], rarest: int, text: str) -> list[tuple[str, int, int, float]]:
    """Postings (word, notice, place, weight): the places of each notice's ``rarest`` words (half of a short one's), weighted by their rarity in all texts.

    Weights add up to 1 for each notice. Only the notices' own words are counted, so as many numbers reach the driver.
    """
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for _, _, words in notices for w in words})])
    held = docs.select(F.array_intersect(F.split(_spaced(F.col(text)), " "), vocabulary).alias("words"))
    seen = {r["word"]: r["count"] for r in held.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    total, postings = max(seen.values(), default=0) + 1, []
    for i, (_, _, words) in enumerate(notices):
        rarity = {w: math.log(1 + total / (seen.get(w, 0) + 1)) for w in words}
        chosen = sorted(rarity, key=lambda w: (-rarity[w], w))[: min(rarest, len(rarity) // 2 + 1)]
        whole = sum(rarity[w] for w in chosen)
        postings += [(w, i, place, rarity[w] / whole) for place, w in enumerate(words) if w in chosen]
    return postings


def read_words(
    docs: DataFrame, phrases: Mapping[str, str], notices: Sequence[tuple[str, tuple[str, ...], list[str]]], indexed: Sequence[str], least: int, key: str, text: str
) -> DataFrame:
    """All that the scan needs of the texts, in one pass, one small row per document.

    ``places`` has per phrase its label, number of places, first and last place.
    For texts with at least ``least`` different ``indexed`` words, ``at`` has
    where these stand, and ``keyed`` the notices whose key phrases are all there.
    """
    vocabulary = F.array(*[F.lit(w) for w in indexed])
    s, n = F.col("s"), F.col("n_words")
    places = []
    for phrase, label in phrases.items():
        pieces = F.split(s, f" (?={phrase} )")
        places.append(F.when(_holds(s, phrase), F.struct(
            F.lit(label).alias("label"), (F.size(pieces) - 1).cast("long").alias("n"),
            _spaces(F.element_at(pieces, 1)).alias("first"), (n - _spaces(F.element_at(pieces, -1))).alias("last"),
        )))
    keyed = F.array(*[F.when(reduce(and_, [_holds(s, k) for k in keys]), F.lit(i)) for i, (_, keys, _) in enumerate(notices)])
    placed = F.transform(F.col("words"), lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    found = F.size(F.array_intersect("words", vocabulary)) >= least
    return (
        docs.select(F.col(key).alias("key"), _spaced(F.col(text)).alias("s"))
        .select("key", "s", (_spaces(s) - 1).alias("n_words"), F.split(F.trim(s), " ").alias("words"))
        .select("*", found.alias("found"))
        .select(
            F.monotonically_increasing_id().alias("row"), "key", "n_words", F.array_compact(F.array(*places)).alias("places"),
            F.when(F.col("found"), F.filter(placed, lambda x: F.array_contains(vocabulary, x["word"]))).alias("at"),
            F.when(F.col("found"), F.array_compact(keyed)).alias("keyed"),
        )
    )


def find_notices(read: DataFrame, postings: Sequence[tuple[str, int, int, float]], least_score: float) -> DataFrame:
    """(row, notice, score) of the notices whose rare words stand in a text as they do in the notice, key phrases included.

    Hits whose distances to the notice's start agree within a few words vote
    together, each word once; the best placement's weight is the score.
    """
    index = F.broadcast(read.sparkSession.createDataFrame(postings, "word string, notice int, place int, weight double"))
    hits = read.where("at is not null").select("row", "keyed", F.inline("at")).join(index, "word")
    start = F.floor((F.col("at") - F.col("place")) / SLACK)
    # Neighbouring stretches overlap, so that no placement is cut in two.
    near = hits.select("row", "notice", "word", "weight", F.array_contains("keyed", F.col("notice")).alias("verified"), F.explode(F.array(start, start + 1)).alias("start"))
    votes = near.groupBy("row", "notice", "start", "word").agg(F.max("weight").alias("weight"), F.max("verified").alias("verified"))
    placed = votes.groupBy("row", "notice", "start").agg(F.sum("weight").alias("score"), F.max("verified").alias("verified"))
    best = placed.where(F.col("score") >= least_score).groupBy("row", "notice").agg(F.max("score").alias("score"), F.max("verified").alias("verified"))
    return best.where("verified").select("row", "notice", F.least(F.lit(1.0), "score").alias("score"))


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, rarest: int = 8, least_score: float = 0.5, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per document: its words, the places of the phrases, and its licences with a score from 0 to 1.

    The words of standard licence notices that are rarest in all ``docs`` form
    an index of word and place. Texts are looked up in it by the rare words that
    they hold; where enough of these stand in the order and distance of a notice,
    and its key phrases are there, the text has that licence. Labels of phrases
    always stay, with score 1. Null and empty texts have no words and no labels;
    repeated rows are scanned each, and equal scores all count.
    """
    notices = templates()
    postings = rare_word_index(docs, notices, rarest, text)
    indexed, least = sorted({w for w, _, _, _ in postings}), 2
    read = materialize(read_words(docs, phrases, notices, indexed, least, key, text), "licence_words")
    labels = F.element_at(F.array(*[F.lit(label) for label, _, _ in notices]), F.col("notice") + 1)
    found = find_notices(read, postings, least_score).groupBy("row").agg(F.collect_set(labels).alias("found"), F.max("score").alias("best"))
    base = F.transform("places", lambda p: p["label"])
    listed = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return read.join(found, "row", "left").select(
        F.col("key").alias(key), "n_words",
        F.aggregate("places", F.lit(0).cast("long"), lambda a, p: a + p["n"]).alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["last"])).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.concat(base, F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
