"""Words that belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import words
from ..operators.ordering import top_k
from ..session import materialize, spread
from ..sources.tables import read_table


def _surprise(seen: Column, row: Column, column: Column, total: Column) -> Column:
    """What one cell of a two-by-two table adds to the log-likelihood ratio."""
    return F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0)


def collocations(lines: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` pairs of neighbouring words with the greatest log-likelihood ratio among those more frequent than chance.

    Pairs are counted once, inside tasks first, and stored; the counts per word
    are sums of those, so a frequent word brings one row for each neighbour.
    """
    there = spread(lines).select(words("line").alias("w"))
    pairs = there.select(F.explode(F.zip_with("w", F.slice("w", F.lit(2), F.size("w")), lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))).alias("p"))
    counts = materialize(pairs.select("p.*").where("second_word is not null").groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n")), "word_pairs")
    total = F.broadcast(counts.agg(F.sum("n").alias("total")))  # one row
    whole = counts.join(counts.groupBy("first_word").agg(F.sum("n").alias("a")), "first_word").join(
        counts.groupBy("second_word").agg(F.sum("n").alias("b")), "second_word"
    ).crossJoin(total)
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    n, a, b, t = (F.col(c).cast("double") for c in ("n", "a", "b", "total"))
    score = 2 * (_surprise(n, a, b, t) + _surprise(a - n, a, t - b, t) + _surprise(b - n, t - a, b, t) + _surprise(t - a - b + n, t - a, t - b, t))
    scored = whole.where(exact("n") * exact("total") > exact("a") * exact("b")).select("first_word", "second_word", "n", F.round(score, 3).alias("score"))
    return top_k(scored, k, [F.desc("score"), "first_word", "second_word"]).select("rank", "first_word", "second_word", "n", "score")


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return collocations(read_table(spark, data_dir, "doc_lines"))


# ---- DuckDB SQL stating what the query above returns ------------------------------------

WORD_COLLOCATIONS_SQL = r"""
WITH l AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS w FROM doc_lines),
i AS (SELECT w, unnest(range(1, len(w))) AS i FROM l),
p AS (SELECT lower(w[i]) AS first_word, lower(w[i + 1]) AS second_word, count(*)::BIGINT AS n FROM i GROUP BY 1, 2),
c AS (SELECT *, (sum(n) OVER (PARTITION BY first_word))::DOUBLE AS a, (sum(n) OVER (PARTITION BY second_word))::DOUBLE AS b, (sum(n) OVER ())::DOUBLE AS t FROM p),
s AS (SELECT first_word, second_word, n, round(2 * (n * ln(n * t / (a * b)) + CASE WHEN a > n THEN (a - n) * ln((a - n) * t / (a * (t - b))) ELSE 0 END
        + CASE WHEN b > n THEN (b - n) * ln((b - n) * t / ((t - a) * b)) ELSE 0 END
        + CASE WHEN t - a - b + n > 0 THEN (t - a - b + n) * ln((t - a - b + n) * t / ((t - a) * (t - b))) ELSE 0 END), 3) AS score
      FROM c WHERE n * t > a * b)
SELECT (row_number() OVER (ORDER BY score DESC, first_word, second_word))::INT AS rank, first_word, second_word, n, score FROM s ORDER BY rank LIMIT 30
"""
