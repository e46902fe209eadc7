"""Word statistics over document lines and merges of earlier word-count outputs.

Tokens are maximal runs of characters other than space, tab, line feed,
carriage return and form feed; words are tokens lower-cased. Counting happens
in the JVM: per-line arrays are exploded and aggregated with map-side partial
aggregation, so a word making up a tenth of all tokens is summed inside every
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.text import count_special, is_special, parse_count, split_first_tab, tally_problem, tokens, words
from ..operators.ordering import positions, top_k, top_k_per_group
from ..session import materialize, spread
from ..sources.sinks import write_tsv
from ..sources.tables import read_table, read_text_lines


def _doc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "doc_lines"))


def _tally_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tally_lines")


# ---- DataFrame-level building blocks -------------------------------------------------

def count_words(lines: DataFrame, line: str = "line", by: tuple[str, ...] = ()) -> DataFrame:
    """(by..., word, n): occurrences of each lower-cased word, optionally per ``by`` columns."""
    exploded = lines.select(*by, F.explode(words(line)).alias("word"))
    return exploded.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def token_positions(lines: DataFrame, line: str = "line", key: str = "line_id") -> DataFrame:
    """(key, position, token): every token with its 1-based place in the line, case kept."""
    return lines.select(key, F.posexplode(tokens(line)).alias("pos", "token")).select(
        key, (F.col("pos") + 1).cast("int").alias("position"), "token"
    )


def token_class_totals(lines: DataFrame, line: str = "line", by: tuple[str, ...] = ()) -> DataFrame:
    """Token occurrences with and without special characters, counted per line without exploding."""
    per_line = lines.select(*by, words(line).alias("_w")).select(
        *by, F.size("_w").alias("_n"), count_special(F.col("_w")).alias("_s")
    )
    return per_line.groupBy(*by).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("with_special"),
        F.coalesce(F.sum(F.col("_n") - F.col("_s")), F.lit(0)).cast("bigint").alias("without_special"),
    )


def parse_tallies(tally: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``word<TAB>count`` lines into (line_id, word, n) and a quarantine (line_id, line, reason)."""
    word, value = split_first_tab("line")
    checked = tally.select("line_id", "line", word.alias("word"), value.alias("value")).withColumn(
        "reason", tally_problem(F.col("line"))
    )
    valid = checked.where(F.col("reason").isNull()).select(
        "line_id", "word", parse_count(F.col("value")).alias("n")
    )
    bad = checked.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    return valid, bad


# ---- queries ---------------------------------------------------------------------------

def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every lower-cased word over all document lines."""
    return count_words(_doc_lines(spark, data_dir))


def word_count_with_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts with each word's special-character flag."""
    counts = count_words(_doc_lines(spark, data_dir))
    return counts.withColumn("special", is_special("word"))


def token_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_class_totals(_doc_lines(spark, data_dir))


def special_token_share_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, including files without tokens."""
    return token_class_totals(_doc_lines(spark, data_dir), by=("file_path",))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_positions(_doc_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = count_words(_doc_lines(spark, data_dir))
    return top_k(counts, 30, [F.col("n").desc(), F.col("word")]).select("rank", "word", "n")


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_words(_doc_lines(spark, data_dir), by=("file_path",))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, lines and occurrences per word.

    A line never spans tasks, so each line emits its word occurrences plus one
    marker per distinct word of the line (``array_distinct``) in a single
    explode; lines containing a word are then counted by summing markers, with
    no shuffle at line level. Two aggregation levels follow, (word, file) then
    word, each combined inside tasks before its shuffle, so neither a hot word
    nor a huge file concentrates raw rows in one task.
    """
    lines = _doc_lines(spark, data_dir).select("file_path", words("line").alias("_w"))
    occurrences = F.transform("_w", lambda w: F.struct(w.alias("word"), F.lit(1).alias("occ"), F.lit(0).alias("first")))
    markers = F.transform(
        F.array_distinct("_w"), lambda w: F.struct(w.alias("word"), F.lit(0).alias("occ"), F.lit(1).alias("first"))
    )
    items = lines.select("file_path", F.explode(F.concat(occurrences, markers)).alias("_i")).select("file_path", "_i.*")
    per_file = items.groupBy("word", "file_path").agg(F.sum("occ").alias("_n"), F.sum("first").alias("_lines"))
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("_lines").cast("bigint").alias("n_lines"),
        F.sum("_n").cast("bigint").alias("n"),
    )


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source file with its line count, byte size (UTF-8 plus a line feed per line) and last line number."""
    lines = _doc_lines(spark, data_dir)
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("n_bytes"),
        F.max("line_no").alias("last_line_no"),
    )


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (1% standard error); sketches merge in any order."""
    exploded = _doc_lines(spark, data_dir).select(F.explode(words("line")).alias("word"))
    return exploded.agg(F.approx_count_distinct("word", 0.01).cast("double").alias("n_words_est"))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 of the most frequent words, each at least 0.1% of all words.

    The sketch tracks 10,000 words, so a count errs by about 0.02% of all words at most;
    the cut lies above 0.1% by more than that.
    """
    exploded = _doc_lines(spark, data_dir).select(F.explode(words("line")).alias("word"))
    summary = exploded.agg(
        F.expr("approx_top_k(word, 100, 10000)").alias("_top"), F.count(F.lit(1)).alias("_total")
    )
    found = summary.select(F.inline("_top"), "_total")
    return found.where(F.col("count") >= F.col("_total") * 0.00125).select(
        F.col("item").alias("word"), F.col("count").alias("n_est")
    )


def word_count_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts listed least frequent first, ties by word, with gapless positions."""
    counts = count_words(_doc_lines(spark, data_dir))
    return positions(counts, [F.col("n"), F.col("word")]).select("position", "n", "word")


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences per token length in characters; shows junk and run-together text at a glance."""
    lengths = _doc_lines(spark, data_dir).select(F.explode(F.transform(tokens("line"), lambda t: F.length(t))).alias("length"))
    return lengths.groupBy("length").agg(F.count(F.lit(1)).alias("n_tokens"))


def parse_tally_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    word, value = split_first_tab("line")
    return _tally_lines(spark, data_dir).select("line_id", word.alias("word"), value.alias("value"))


def merge_tallies(valid: DataFrame) -> DataFrame:
    """Total and line count per word; a total beyond signed 64 bits fails the job."""
    summed = valid.groupBy("word").agg(
        F.sum(F.col("n").cast("decimal(20,0)")).alias("_total"), F.count(F.lit(1)).alias("n_lines")
    )
    in_range = F.col("_total").between(F.lit(-(2**63)), F.lit(2**63 - 1))
    total = F.when(in_range, F.col("_total").cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("word total beyond 64 bits for word: "), F.col("word")))
    )
    return summed.select("word", total.cast("bigint").alias("total"), "n_lines")


def merge_tally_files(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = parse_tallies(_tally_lines(spark, data_dir))
    return merge_tallies(valid)


def sort_tallies(valid: DataFrame) -> DataFrame:
    return positions(valid.select("n", "word"), [F.col("n"), F.col("word")]).select("position", "n", "word")


def sort_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = parse_tallies(_tally_lines(spark, data_dir))
    return sort_tallies(valid)


# ---- entry points ----------------------------------------------------------------------

def _input_lines(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Lines of a doc-lines table (``source`` parquet) or of a plain-text file or folder (text)."""
    if source not in ("parquet", "text"):
        raise ValueError(f"lines are read from parquet or text, not {source!r}")
    return spark.read.parquet(path) if source == "parquet" else read_text_lines(spark, path)


def run_word_count(spark: SparkSession, input_path: str, output_dir: str, source: str = "parquet") -> None:
    """Write ``word<TAB>n`` lines for the lines at ``input_path``; fails if the folder exists."""
    counts = count_words(_input_lines(spark, input_path, source))
    write_tsv(counts, ["word", "n"], output_dir)


def run_word_count_with_counters(
    spark: SparkSession, input_path: str, output_dir: str, source: str = "parquet"
) -> dict[str, int]:
    """Write ``word<TAB>n`` lines and return the with_special / without_special counters of the run.

    The counters are observed on the aggregated rows while they are written,
    so they cost no extra pass over the input.
    """
    counts = count_words(_input_lines(spark, input_path, source)).withColumn("special", is_special("word"))
    obs = Observation("token_classes")
    observed = counts.observe(
        obs,
        F.coalesce(F.sum(F.when(F.col("special"), F.col("n"))), F.lit(0)).alias("with_special"),
        F.coalesce(F.sum(F.when(~F.col("special"), F.col("n"))), F.lit(0)).alias("without_special"),
    )
    write_tsv(observed, ["word", "n"], output_dir)
    return {k: int(v) for k, v in obs.get.items()}


def run_word_count_sorted(spark: SparkSession, input_path: str, output_dir: str, single_file: bool = False) -> None:
    """Count and sort in one run; ``n<TAB>word`` lines, least frequent first, in part-file order
    (or in one file with ``single_file``)."""
    counts = count_words(spark.read.parquet(input_path))
    ordered = positions(counts, [F.col("n"), F.col("word")]).orderBy("position")
    write_tsv(ordered, ["n", "word"], output_dir, single_file=single_file)


def run_sort_word_count(
    spark: SparkSession, input_path: str, output_dir: str, quarantine_dir: str, single_file: bool = False
) -> None:
    """Read ``word<TAB>count`` text lines (a file or folder), quarantine bad ones, write sorted ``n<TAB>word``
    (in part-file order, or in one file with ``single_file``)."""
    raw = spark.read.text(input_path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )
    valid, bad = parse_tallies(raw)
    bad.write.mode("errorifexists").parquet(quarantine_dir)
    ordered = sort_tallies(valid).orderBy("position")
    write_tsv(ordered, ["n", "word"], output_dir, single_file=single_file)


def run_merge_tally_files(
    spark: SparkSession, input_path: str, output_dir: str, quarantine_dir: str
) -> None:
    """Merge the tally-lines table at ``input_path`` into ``word<TAB>total`` lines."""
    valid, bad = parse_tallies(spark.read.parquet(input_path))
    bad.write.mode("errorifexists").parquet(quarantine_dir)
    write_tsv(merge_tallies(valid), ["word", "total"], output_dir)


def keywords_per_file(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each file that are most frequent there and rarest in other files (tf-idf).

    Words are counted per file before anything else, so a hot word costs one
    row a file. Words in every file score 0 and leave before the ranking, which
    takes the best ``k`` inside tasks first.
    """
    counts = materialize(count_words(lines, by=("file_path",)), "file_word_counts")
    # Stored, so that adaptive execution can split the join at a word that very many files hold.
    spread = materialize(counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")), "word_files")
    n_files = lines.agg(F.count_distinct("file_path")).first()[0]
    scored = counts.join(spread.where(F.col("n_files") < n_files), "word").withColumn(
        "score", F.round(F.col("n") * F.log(F.lit(float(n_files)) / F.col("n_files")), 6)
    )
    best = top_k_per_group(scored.where("score > 0"), ["file_path"], k, [F.col("score").desc(), F.col("word")])
    return best.select("file_path", "rank", "word", "n", "n_files", "score")


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords_per_file(_doc_lines(spark, data_dir))


# ---- DuckDB SQL stating what the queries above return -----------------------------------

_WORDS = r"lower(unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')))"

WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS n FROM (SELECT {_WORDS} AS word FROM doc_lines) GROUP BY word"

WORD_COUNT_WITH_COUNTERS_SQL = (
    "SELECT word, n, regexp_matches(word, '[^a-z0-9]') AS special FROM (" + WORD_COUNT_SQL + ")"
)

TOKEN_CLASS_COUNTS_SQL = f"""
SELECT count(word)::BIGINT AS n_tokens,
       (count(word) FILTER (WHERE regexp_matches(word, '[^a-z0-9]')))::BIGINT AS with_special,
       (count(word) FILTER (WHERE NOT regexp_matches(word, '[^a-z0-9]')))::BIGINT AS without_special
FROM (SELECT {_WORDS} AS word FROM doc_lines)
"""

SPECIAL_TOKEN_SHARE_PER_FILE_SQL = f"""
WITH t AS (SELECT file_path, {_WORDS} AS word FROM doc_lines),
     f AS (SELECT DISTINCT file_path FROM doc_lines)
SELECT f.file_path, count(word)::BIGINT AS n_tokens,
       (count(word) FILTER (WHERE regexp_matches(word, '[^a-z0-9]')))::BIGINT AS with_special,
       (count(word) FILTER (WHERE NOT regexp_matches(word, '[^a-z0-9]')))::BIGINT AS without_special
FROM f LEFT JOIN t USING (file_path) GROUP BY f.file_path
"""

TOKENIZE_LINES_SQL = r"""
WITH t AS (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM doc_lines)
SELECT line_id, i::INT AS position, toks[i] AS token
FROM t, unnest(generate_series(1, len(toks))) AS g(i)
"""

TOP_WORDS_SQL = (
    "SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS rank, word, n FROM ("
    + WORD_COUNT_SQL + ") ORDER BY rank LIMIT 30"
)

WORD_COUNT_PER_FILE_SQL = (
    f"SELECT file_path, word, count(*)::BIGINT AS n FROM (SELECT file_path, {_WORDS} AS word FROM doc_lines) "
    "GROUP BY file_path, word"
)

FILE_KEYWORDS_SQL = f"""
WITH c AS ({WORD_COUNT_PER_FILE_SQL}),
f AS (SELECT word, count(*)::BIGINT AS n_files FROM c GROUP BY word),
s AS (
  SELECT file_path, word, n, n_files,
         round(n * ln((SELECT count(DISTINCT file_path) FROM doc_lines)::DOUBLE / n_files), 6) AS score
  FROM c JOIN f USING (word))
SELECT file_path, (row_number() OVER w)::INT AS rank, word, n, n_files, score FROM s WHERE score > 0
WINDOW w AS (PARTITION BY file_path ORDER BY score DESC, word) QUALIFY row_number() OVER w <= 10
"""

DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT file_path)::BIGINT AS n_files, count(DISTINCT line_id)::BIGINT AS n_lines,
       count(*)::BIGINT AS n
FROM (SELECT file_path, line_id, {_WORDS} AS word FROM doc_lines) GROUP BY word
"""

FILE_MANIFEST_SQL = """
SELECT file_path, count(*)::BIGINT AS n_lines, sum(strlen(line) + 1)::BIGINT AS n_bytes,
       max(line_no)::BIGINT AS last_line_no
FROM doc_lines GROUP BY file_path
"""

WORD_COUNT_SORTED_SQL = (
    "SELECT row_number() OVER (ORDER BY n, word) AS position, n, word FROM (" + WORD_COUNT_SQL + ")"
)

PARSE_TALLY_LINES_SQL = """
SELECT line_id,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS word,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
FROM tally_lines
"""

WORD_LENGTH_HISTOGRAM_SQL = r"""
SELECT length(token)::INT AS length, count(*)::BIGINT AS n_tokens
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM doc_lines) GROUP BY 1
"""

_VALID_TALLIES = (
    "SELECT line_id, word, TRY_CAST(trim(value, ' ') AS BIGINT) AS n FROM (" + PARSE_TALLY_LINES_SQL + ") "
    "WHERE regexp_full_match(trim(value, ' '), '[+-]?[0-9]+') "
    "AND TRY_CAST(trim(value, ' ') AS BIGINT) IS NOT NULL "
    "AND line_id IN (SELECT line_id FROM tally_lines WHERE strpos(line, chr(9)) > 0)"
)

MERGE_TALLY_FILES_SQL = (
    "SELECT word, sum(n)::BIGINT AS total, count(*)::BIGINT AS n_lines FROM (" + _VALID_TALLIES + ") GROUP BY word"
)

SORT_WORD_COUNT_SQL = (
    "SELECT row_number() OVER (ORDER BY n, word) AS position, n, word FROM (" + _VALID_TALLIES + ")"
)
