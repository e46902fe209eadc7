"""Movie catalogue parsing and per-movie rating analytics.

Ratings are aggregated per movie *before* any join with the catalogue, so a
movie holding a tenth of all ratings is combined inside every task, and the
join itself pairs two relations of one row per movie. Means are exact decimal
sums over counts, rounded once to a double, so equal means are equal doubles
whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.formats import double_text
from ..functions.movies import ID_PATTERN, THREE_FIELDS, csv_field, genre_list, release_year, strip_cr, unquote
from ..functions.ratings import exact_sum, has_rating, latest_per_user_movie, mean_of, usable_rating
from ..operators.ordering import top_k, top_k_distinct, top_k_per_group
from ..session import run_dir
from ..sources.sinks import write_lines, write_tsv
from ..sources.tables import read_ratings_csv, read_table, read_text_lines
from ..sources.versioned import staged

HEADER_ID = "movieId"


def _movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_lines")


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


# ---- catalogue ----------------------------------------------------------------------

def parse_catalogue_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``movieId,title,genres`` CSV lines.

    Returns (valid rows: line_id, movie_id, title, genres) and a quarantine
    (line_id, line, reason). Empty lines and header lines (first field exactly
    ``movieId``, anywhere in a file) are skipped.
    """
    text = strip_cr("line")
    prepared = lines.select("line_id", "line", text.alias("_l"))
    skipped = (F.col("_l") == "") | (F.get(F.split("_l", ","), 0) == HEADER_ID)
    body = prepared.where(~skipped)
    well_formed = F.col("_l").rlike(THREE_FIELDS)
    raw_id = unquote(csv_field(F.col("_l"), 1))
    reason = F.when(~well_formed, F.lit("not_three_csv_fields")).when(
        ~raw_id.rlike(ID_PATTERN), F.lit("invalid_movie_id")
    )
    checked = body.withColumn("reason", reason)
    valid = checked.where(F.col("reason").isNull()).select(
        "line_id",
        raw_id.cast("bigint").alias("movie_id"),
        unquote(csv_field(F.col("_l"), 2)).alias("title"),
        unquote(csv_field(F.col("_l"), 3)).alias("genres"),
    )
    bad = checked.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    return valid, bad


def catalogue_from(valid: DataFrame) -> DataFrame:
    """One row per movie id: the line with the greatest title, then genres."""
    best = F.max(F.struct("title", "genres")).alias("_b")
    return valid.groupBy("movie_id").agg(best).select("movie_id", "_b.title", "_b.genres")


def catalogue(lines: DataFrame) -> DataFrame:
    valid, _ = parse_catalogue_lines(lines)
    return catalogue_from(valid)


# ---- per-movie aggregates ---------------------------------------------------------------

def rating_totals(ratings: DataFrame) -> DataFrame:
    """(movie_id, n_ratings, sum_rating) over rows with a movie and a rating that is not NaN."""
    usable = ratings.where(F.col("movie_id").isNotNull() & has_rating())
    return usable.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), exact_sum().alias("sum_rating")
    )


def movie_averages(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """(movie_id, title, n_ratings, avg_rating) per catalogue movie; 0.0 for unrated movies."""
    joined = movies.join(rating_totals(ratings), "movie_id", "left")
    n = F.coalesce("n_ratings", F.lit(0)).cast("bigint")
    return joined.select(
        "movie_id", "title", n.alias("n_ratings"), mean_of("sum_rating", n, 0.0).alias("avg_rating")
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", "title", F.explode(genre_list("genres")).alias("genre"))


def _text_id_desc():
    return F.col("movie_id").cast("string").desc()


def best_distinct_averages(averages: DataFrame, k: int = 30) -> DataFrame:
    """The k highest distinct averages, each with the movie whose id is greatest as text."""
    rows = averages.select("movie_id", "title", "avg_rating")
    best = top_k_distinct(rows, k, "avg_rating", F.col("movie_id").cast("string"))
    return best.select("rank", "movie_id", "title", "avg_rating")


# ---- queries ---------------------------------------------------------------------------

def parse_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue(_movie_lines(spark, data_dir))


def average_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_averages(catalogue(_movie_lines(spark, data_dir)), _ratings(spark, data_dir))


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all per-movie averages, then rank the 30 best distinct averages from the staged copy."""
    averages = movie_averages(catalogue(_movie_lines(spark, data_dir)), _ratings(spark, data_dir))
    staged_averages = staged(spark, averages, run_dir(spark, "top_rated_staging"))
    return best_distinct_averages(staged_averages)


def top_rated_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    averages = movie_averages(catalogue(_movie_lines(spark, data_dir)), _ratings(spark, data_dir))
    best = top_k(averages, 30, [F.col("avg_rating").desc(), _text_id_desc()])
    return best.select("rank", "movie_id", "title", "avg_rating")


def export_movie_averages_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    averages = movie_averages(catalogue(_movie_lines(spark, data_dir)), _ratings(spark, data_dir))
    return averages.select(F.concat_ws("\t", "title", double_text("avg_rating")).alias("line"))


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct raters, min, max and mean per catalogue movie.

    Distinct raters are counted in two levels, (movie, user) then movie, so the
    hot movie's users are combined inside tasks before the shuffle.
    """
    ratings = _ratings(spark, data_dir).where(F.col("movie_id").isNotNull() & has_rating())
    per_user = ratings.groupBy("movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), exact_sum().alias("_s"),
        F.min("rating").alias("_lo"), F.max("rating").alias("_hi"),
    )
    per_movie = per_user.groupBy("movie_id").agg(
        F.sum("_n").alias("n_ratings"), F.count("user_id").alias("n_users"), F.sum("_s").alias("_s"),
        F.min("_lo").alias("min_rating"), F.max("_hi").alias("max_rating"),
    )
    movies = catalogue(_movie_lines(spark, data_dir))
    joined = movies.join(per_movie, "movie_id", "left")
    n = F.coalesce("n_ratings", F.lit(0)).cast("bigint")
    return joined.select(
        "movie_id", "title", n.alias("n_ratings"),
        F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
        "min_rating", "max_rating", mean_of("_s", n).alias("avg_rating"),
    )


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = catalogue(_movie_lines(spark, data_dir))
    per_movie = movie_genres(movies).join(rating_totals(_ratings(spark, data_dir)), "movie_id", "left")
    per_genre = per_movie.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.sum("sum_rating").alias("_s"),
    )
    return per_genre.select("genre", "n_movies", "n_ratings", mean_of("_s", "n_ratings").alias("avg_rating"))


def top_rated_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = catalogue(_movie_lines(spark, data_dir))
    averages = movie_averages(movies, _ratings(spark, data_dir)).select("movie_id", "avg_rating")
    rows = movie_genres(movies).join(averages, "movie_id")
    best = top_k_per_group(rows, ["genre"], 10, [F.col("avg_rating").desc(), _text_id_desc()])
    return best.select("genre", "rank", "movie_id", "title", "avg_rating")


def release_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = catalogue(_movie_lines(spark, data_dir)).withColumn("release_year", release_year("title"))
    joined = movies.join(rating_totals(_ratings(spark, data_dir)), "movie_id", "left")
    per_year = joined.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.sum("sum_rating").alias("_s"),
    )
    return per_year.select("release_year", "n_movies", "n_ratings", mean_of("_s", "n_ratings").alias("avg_rating"))


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = _ratings(spark, data_dir).where(F.col("movie_id").isNotNull() & has_rating()).select("movie_id").distinct()
    return catalogue(_movie_lines(spark, data_dir)).join(rated, "movie_id", "left_anti")


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated ids missing from the catalogue, aggregated before the anti-join."""
    ratings = _ratings(spark, data_dir).where(F.col("movie_id").isNotNull())
    per_user = ratings.groupBy("movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("loaded_at").alias("_first")
    )
    per_movie = per_user.groupBy("movie_id").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_users"),
        F.min("_first").alias("first_loaded_at"),
    )
    ids = catalogue(_movie_lines(spark, data_dir)).select("movie_id")
    return per_movie.join(ids, "movie_id", "left_anti")


RATING_FIELDS = ["user_id", "movie_id", "rating", "rated_at", "loaded_at"]
RATING_REASONS = [
    "missing_movie_id", "unknown_movie_id", "missing_rating", "rating_off_scale", "missing_rated_at", "repeated_row",
]


def _rating_flags(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    ids = movies.select("movie_id").withColumn("_known", F.lit(True))
    r = ratings.join(ids, "movie_id", "left")
    off_scale = F.col("rating").isNotNull() & ~F.coalesce(
        F.col("rating").isin([x / 2 for x in range(1, 11)]), F.lit(False)
    )
    return r.withColumn(
        "reasons",
        F.array_compact(F.array(
            F.when(F.col("movie_id").isNull(), F.lit("missing_movie_id")),
            F.when(F.col("movie_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_movie_id")),
            F.when(F.col("rating").isNull(), F.lit("missing_rating")),
            F.when(off_scale, F.lit("rating_off_scale")),
            F.when(F.col("rated_at").isNull(), F.lit("missing_rated_at")),
        )),
    ).drop("_known")


def rating_problem_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """(reason, n_rows) for all six reasons.

    Rows are first collapsed to (row, copies) groups, so groups of copies are
    combined inside tasks and unknown ids are checked once per distinct row.
    """
    groups = ratings.groupBy(*RATING_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    flagged = _rating_flags(groups, movies)
    sums = [
        F.coalesce(F.sum(F.when(F.array_contains("reasons", r), F.col("_n"))), F.lit(0)).cast("bigint").alias(r)
        for r in RATING_REASONS[:-1]
    ]
    sums.append(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("repeated_row"))
    stack = "stack(6, " + ", ".join(f"'{r}', {r}" for r in RATING_REASONS) + ") as (reason, n_rows)"
    return flagged.agg(*sums).selectExpr(stack)


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_problem_counts(_ratings(spark, data_dir), catalogue(_movie_lines(spark, data_dir)))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each (user, movie)'s latest usable row by rated_at, then loaded_at, then rating."""
    return latest_per_user_movie(ratings.where(usable_rating()))


def latest_rating_per_user_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_ratings(_ratings(spark, data_dir))


def current_average_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    current = latest_ratings(_ratings(spark, data_dir))
    per_movie = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_users"), exact_sum().alias("_s"))
    joined = catalogue(_movie_lines(spark, data_dir)).join(per_movie, "movie_id", "left")
    n = F.coalesce("n_users", F.lit(0)).cast("bigint")
    return joined.select("movie_id", "title", n.alias("n_users"), mean_of("_s", n, 0.0).alias("avg_rating"))


# ---- entry points ----------------------------------------------------------------------

def run_parse_movies(spark: SparkSession, movie_lines_path: str, output_root: str) -> None:
    """Write the parsed catalogue table and the quarantine of bad lines under ``output_root``."""
    valid, bad = parse_catalogue_lines(spark.read.parquet(movie_lines_path))
    bad.write.mode("errorifexists").parquet(f"{output_root}/quarantine")
    catalogue_from(valid).write.mode("errorifexists").parquet(f"{output_root}/catalogue")


def run_average_rating_per_movie(
    spark: SparkSession, movie_lines_path: str, ratings_path: str, output_table: str
) -> None:
    movies = catalogue(spark.read.parquet(movie_lines_path))
    movie_averages(movies, spark.read.parquet(ratings_path)).write.mode("errorifexists").parquet(output_table)


def run_top_rated(
    spark: SparkSession, movie_lines_path: str, ratings_path: str, staging: str, output_dir: str, k: int = 30
) -> DataFrame:
    """Two stages: per-movie averages are committed to ``staging`` first; ranking reads them back.

    A rerun after a stop reuses a completed staging commit. The ranked
    ``title<TAB>avg_rating`` lines are written highest first; the job fails if
    ``output_dir`` exists.
    """
    return _rank_staged(spark, spark.read.parquet(movie_lines_path), spark.read.parquet(ratings_path), staging, output_dir, k)


def run_top_rated_from_csv(
    spark: SparkSession, movies_csv: str, ratings_csv: str, staging: str, output_dir: str, k: int = 30
) -> DataFrame:
    """As :func:`run_top_rated`, from CSV files ``movieId,title,genres`` and ``userId,movieId,rating,timestamp``."""
    return _rank_staged(spark, read_text_lines(spark, movies_csv), read_ratings_csv(spark, ratings_csv), staging, output_dir, k)


def _rank_staged(
    spark: SparkSession, movie_lines: DataFrame, ratings: DataFrame, staging: str, output_dir: str, k: int
) -> DataFrame:
    averages = staged(spark, movie_averages(catalogue(movie_lines), ratings), staging)
    board = best_distinct_averages(averages, k)
    write_tsv(board.coalesce(1).sortWithinPartitions("rank"), ["title", double_text("avg_rating")], output_dir)
    return board


def run_export_movie_averages(
    spark: SparkSession, movie_lines_path: str, ratings_path: str, output_dir: str
) -> None:
    movies = catalogue(spark.read.parquet(movie_lines_path))
    averages = movie_averages(movies, spark.read.parquet(ratings_path))
    write_lines(averages, F.concat_ws("\t", "title", double_text("avg_rating")), output_dir)


def run_validate_ratings(spark: SparkSession, ratings_path: str, movie_lines_path: str, output_root: str) -> DataFrame:
    """Write ``quarantine`` (rows with any problem but repetition, with their reasons) and
    ``clean`` (every other row, one per group of identical rows); return the per-reason counts."""
    ratings = spark.read.parquet(ratings_path)
    movies = catalogue(spark.read.parquet(movie_lines_path))
    flagged = _rating_flags(ratings, movies)
    flagged.where(F.size("reasons") > 0).write.mode("errorifexists").parquet(f"{output_root}/quarantine")
    clean = flagged.where(F.size("reasons") == 0).select(*RATING_FIELDS).distinct()
    clean.write.mode("errorifexists").parquet(f"{output_root}/clean")
    return rating_problem_counts(ratings, movies)


# ---- DuckDB SQL stating what the queries above return -----------------------------------

_FIELD_SQL = '("(?:[^"]|"")*"|(?:[^",][^,]*)?)'
_LINE_SQL = f"^{_FIELD_SQL},{_FIELD_SQL},{_FIELD_SQL}$"


def _unquote_sql(f: str) -> str:
    return f"""CASE WHEN {f} LIKE '"%' THEN replace(substr({f}, 2, length({f}) - 2), '""', '"') ELSE {f} END"""


PARSE_MOVIES_SQL = f"""
WITH l AS (SELECT line_id, regexp_replace(line, '\\r$', '') AS l FROM movie_lines),
     b AS (SELECT * FROM l WHERE l <> '' AND split_part(l, ',', 1) <> 'movieId' AND regexp_full_match(l, '{_LINE_SQL}')),
     f AS (SELECT line_id, regexp_extract(l, '{_LINE_SQL}', 1) AS f1, regexp_extract(l, '{_LINE_SQL}', 2) AS f2,
                  regexp_extract(l, '{_LINE_SQL}', 3) AS f3 FROM b),
     u AS (SELECT {_unquote_sql('f1')} AS id, {_unquote_sql('f2')} AS title, {_unquote_sql('f3')} AS genres FROM f)
SELECT CAST(id AS BIGINT) AS movie_id, title, genres FROM u WHERE regexp_full_match(id, '[0-9]{{1,18}}')
QUALIFY row_number() OVER (PARTITION BY CAST(id AS BIGINT) ORDER BY title DESC, genres DESC) = 1
"""

_RATED_SQL = "movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)"
_TOTALS_SQL = (
    "SELECT movie_id, count(*) AS n, sum(rating::DECIMAL(38,10)) AS s FROM ratings "
    f"WHERE {_RATED_SQL} GROUP BY movie_id"
)

AVERAGE_RATING_PER_MOVIE_SQL = f"""
WITH cat AS ({PARSE_MOVIES_SQL}), t AS ({_TOTALS_SQL})
SELECT movie_id, title, coalesce(n, 0)::BIGINT AS n_ratings,
       CASE WHEN n > 0 THEN (100 * s)::DOUBLE / (100 * n) ELSE 0.0 END AS avg_rating
FROM cat LEFT JOIN t USING (movie_id)
"""

TOP_RATED_SQL = f"""
WITH a AS ({AVERAGE_RATING_PER_MOVIE_SQL}),
     g AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY avg_rating ORDER BY CAST(movie_id AS VARCHAR) DESC) = 1)
SELECT (row_number() OVER (ORDER BY avg_rating DESC))::INT AS rank, movie_id, title, avg_rating
FROM g ORDER BY avg_rating DESC LIMIT 30
"""

TOP_RATED_WITH_TIES_SQL = f"""
WITH a AS ({AVERAGE_RATING_PER_MOVIE_SQL})
SELECT (row_number() OVER (ORDER BY avg_rating DESC, CAST(movie_id AS VARCHAR) DESC))::INT AS rank,
       movie_id, title, avg_rating
FROM a ORDER BY rank LIMIT 30
"""

EXPORT_MOVIE_AVERAGES_TSV_SQL = f"""
SELECT title || chr(9) || CAST(avg_rating AS VARCHAR) AS line FROM ({AVERAGE_RATING_PER_MOVIE_SQL})
"""

MOVIE_RATING_SUMMARY_SQL = f"""
WITH cat AS ({PARSE_MOVIES_SQL}),
     t AS (SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS u, min(rating) AS lo, max(rating) AS hi,
                  sum(rating::DECIMAL(38,10)) AS s FROM ratings WHERE {_RATED_SQL} GROUP BY movie_id)
SELECT movie_id, title, coalesce(n, 0)::BIGINT AS n_ratings, coalesce(u, 0)::BIGINT AS n_users,
       lo AS min_rating, hi AS max_rating, CASE WHEN n > 0 THEN (100 * s)::DOUBLE / (100 * n) END AS avg_rating
FROM cat LEFT JOIN t USING (movie_id)
"""

_GENRES_SQL = (
    f"SELECT * FROM (SELECT DISTINCT movie_id, title, unnest(string_split(genres, '|')) AS genre "
    f"FROM ({PARSE_MOVIES_SQL})) WHERE genre <> ''"
)

GENRE_RATING_SUMMARY_SQL = f"""
WITH g AS ({_GENRES_SQL}), t AS ({_TOTALS_SQL})
SELECT genre, count(*)::BIGINT AS n_movies, coalesce(sum(n), 0)::BIGINT AS n_ratings,
       CASE WHEN sum(n) > 0 THEN (100 * sum(s))::DOUBLE / (100 * sum(n)) END AS avg_rating
FROM g LEFT JOIN t USING (movie_id) GROUP BY genre
"""

TOP_RATED_PER_GENRE_SQL = f"""
WITH g AS ({_GENRES_SQL}), a AS ({AVERAGE_RATING_PER_MOVIE_SQL})
SELECT genre, rank, movie_id, title, avg_rating FROM (
  SELECT g.genre, (row_number() OVER (PARTITION BY g.genre
                   ORDER BY a.avg_rating DESC, CAST(a.movie_id AS VARCHAR) DESC))::INT AS rank,
         a.movie_id, a.title, a.avg_rating
  FROM g JOIN a USING (movie_id)) WHERE rank <= 10
"""

RELEASE_YEAR_SUMMARY_SQL = f"""
WITH cat AS (SELECT *, CASE WHEN regexp_matches(title, ' \\(([0-9]{{4}})\\)$')
                            THEN CAST(regexp_extract(title, ' \\(([0-9]{{4}})\\)$', 1) AS INT) END AS release_year
             FROM ({PARSE_MOVIES_SQL})),
     t AS ({_TOTALS_SQL})
SELECT release_year, count(*)::BIGINT AS n_movies, coalesce(sum(n), 0)::BIGINT AS n_ratings,
       CASE WHEN sum(n) > 0 THEN (100 * sum(s))::DOUBLE / (100 * sum(n)) END AS avg_rating
FROM cat LEFT JOIN t USING (movie_id) GROUP BY release_year
"""

UNRATED_MOVIES_SQL = f"""
SELECT movie_id, title, genres FROM ({PARSE_MOVIES_SQL})
WHERE movie_id NOT IN (SELECT movie_id FROM ratings WHERE {_RATED_SQL})
"""

ORPHAN_RATINGS_SQL = f"""
SELECT movie_id, count(*)::BIGINT AS n_rows, count(DISTINCT user_id)::BIGINT AS n_users,
       min(loaded_at) AS first_loaded_at
FROM ratings WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM ({PARSE_MOVIES_SQL}))
GROUP BY movie_id
"""

_SCALE_SQL = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

VALIDATE_RATINGS_SQL = f"""
WITH cat AS ({PARSE_MOVIES_SQL})
SELECT 'missing_movie_id' AS reason, (SELECT count(*) FROM ratings WHERE movie_id IS NULL)::BIGINT AS n_rows
UNION ALL SELECT 'unknown_movie_id', (SELECT count(*) FROM ratings
                                      WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM cat))::BIGINT
UNION ALL SELECT 'missing_rating', (SELECT count(*) FROM ratings WHERE rating IS NULL)::BIGINT
UNION ALL SELECT 'rating_off_scale', (SELECT count(*) FROM ratings
                                      WHERE rating IS NOT NULL AND (isnan(rating) OR rating NOT IN {_SCALE_SQL}))::BIGINT
UNION ALL SELECT 'missing_rated_at', (SELECT count(*) FROM ratings WHERE rated_at IS NULL)::BIGINT
UNION ALL SELECT 'repeated_row', ((SELECT count(*) FROM ratings)
                                  - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)))::BIGINT
"""

LATEST_RATING_PER_USER_MOVIE_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, loaded_at FROM ratings
WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL AND rating IN {_SCALE_SQL}
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, loaded_at DESC, rating DESC) = 1
"""

CURRENT_AVERAGE_RATING_PER_MOVIE_SQL = f"""
WITH cat AS ({PARSE_MOVIES_SQL}),
     t AS (SELECT movie_id, count(*) AS n, sum(rating::DECIMAL(38,10)) AS s
           FROM ({LATEST_RATING_PER_USER_MOVIE_SQL}) GROUP BY movie_id)
SELECT movie_id, title, coalesce(n, 0)::BIGINT AS n_users, CASE WHEN n > 0 THEN (100 * s)::DOUBLE / (100 * n) ELSE 0.0 END AS avg_rating
FROM cat LEFT JOIN t USING (movie_id)
"""
