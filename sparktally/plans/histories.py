"""How things unfold over time: versions of a rating, sittings of a user, users who come back, stays in departments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ratings import usable_rating, utc_month
from ..sources.tables import read_employee_text, read_table
from .employees import DAY_FIRST_DATE, ISO_DATE

SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each user's rating of a movie, with the period in which it was valid.

    Deliveries of one rating time form one version: the last delivered value, then the greatest.
    """
    rows = read_table(spark, data_dir, "ratings").where(usable_rating())
    versions = rows.groupBy("user_id", "movie_id", F.col("rated_at").alias("valid_from")).agg(
        F.max(F.struct("loaded_at", "rating")).alias("_last")
    )
    following = Window.partitionBy("user_id", "movie_id").orderBy("valid_from")
    return versions.select(
        "user_id", "movie_id", F.col("_last.rating").alias("rating"), "valid_from",
        F.lead("valid_from").over(following).alias("valid_to"),
    )


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ratings in sittings, which end with more than 30 minutes without a rating."""
    rows = read_table(spark, data_dir, "ratings").where(F.col("rated_at").isNotNull())
    moments = rows.groupBy("user_id", "rated_at", "movie_id").agg(F.count(F.lit(1)).alias("_n"))
    # Few bytes become many sorted and grouped rows in memory, so these partitions are not merged by their bytes.
    moments = moments.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "user_id")
    in_order = Window.partitionBy("user_id").orderBy("rated_at")
    pause = F.unix_micros("rated_at") - F.unix_micros(F.lag("rated_at").over(in_order))
    begins = moments.withColumn("_begins", (F.coalesce(pause, F.lit(0)) > SESSION_GAP_MICROS).cast("int"))
    numbered = begins.withColumn("_session", F.sum("_begins").over(in_order))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("rated_at").alias("session_start"), F.max("rated_at").alias("session_end"),
        F.sum("_n").alias("n_rows"), F.count_distinct("movie_id").alias("n_movies"),
    ).drop("_session")


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users who began rating in a month, how many rate in each later month."""
    rows = read_table(spark, data_dir, "ratings").where(F.col("rated_at").isNotNull())
    active = rows.groupBy("user_id").agg(F.collect_set(utc_month("rated_at")).alias("_months"))
    months = active.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("_month"))
    since = F.months_between("_month", "cohort_month").cast("int").alias("months_since")
    counts = months.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("n_users"))
    # Everyone is active in the first month, so its count is the size of the cohort.
    size = F.max("n_users").over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", size.alias("cohort_size"), "n_users")


def calendar_day(column: str) -> Column:
    """The date of text written YYYY-MM-DD or DD/MM/YYYY; null for other text and days that don't exist."""
    day = F.col(column)
    return F.when(day.rlike(ISO_DATE), F.try_to_date(day, "yyyy-MM-dd")).when(day.rlike(DAY_FIRST_DATE), F.try_to_date(day, "dd/MM/yyyy"))


def hires(emp: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(emp_no, dept_no, day) of the rows that say who joined what when, and the other rows with their ``reason``."""
    reason = F.when(F.col("emp_no").isNull(), "no employee number").when(F.col("dept_no").isNull(), "no department")
    checked = emp.withColumn("_day", calendar_day("hire_date"))
    checked = checked.withColumn("reason", reason.when(F.col("_day").isNull(), "no such hire date"))
    usable = checked.where("reason is null").select("emp_no", "dept_no", F.col("_day").alias("day"))
    return usable, checked.where("reason is not null").drop("_day")


def department_stays(emp: DataFrame) -> DataFrame:
    """Each employee's stays in departments: neighbouring hires into one department form one stay.

    Repeated rows collapse inside tasks; a window then holds the distinct days of one employee.
    """
    joined = hires(emp)[0].distinct()
    in_order = Window.partitionBy("emp_no").orderBy("day", "dept_no")
    moves = joined.withColumn("_from", F.lag("dept_no").over(in_order)).where(~F.col("dept_no").eqNullSafe(F.col("_from")))
    return moves.select("emp_no", "dept_no", F.col("day").alias("from_date"), F.lead("day").over(in_order).alias("to_date"))


def employee_department_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_stays(read_table(spark, data_dir, "employees"))


def run_department_history(spark: SparkSession, employees_path: str, output_dir: str, quarantine_dir: str) -> None:
    """Write the stays, and the rows that say nothing about one with their reason."""
    emp = read_employee_text(spark, employees_path)
    hires(emp)[1].write.mode("errorifexists").parquet(quarantine_dir)
    department_stays(emp).write.mode("errorifexists").parquet(output_dir)


# ---- DuckDB SQL stating what the queries above return -----------------------------------

RATING_HISTORY_SQL = """
WITH v AS (
  SELECT user_id, movie_id, rated_at, rating FROM ratings
  WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL AND rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, rated_at ORDER BY loaded_at DESC NULLS LAST, rating DESC) = 1)
SELECT user_id, movie_id, rating, rated_at AS valid_from,
       lead(rated_at) OVER (PARTITION BY user_id, movie_id ORDER BY rated_at) AS valid_to
FROM v
"""

RATING_SESSIONS_SQL = """
WITH g AS (
  SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) > INTERVAL 30 MINUTE AS begins
  FROM ratings WHERE rated_at IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY user_id ORDER BY rated_at) AS session FROM g)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
       count(*)::BIGINT AS n_rows, count(DISTINCT movie_id)::BIGINT AS n_movies
FROM s GROUP BY user_id, session
"""

USER_RETENTION_COHORTS_SQL = """
WITH m AS (
  SELECT DISTINCT user_id, date_trunc('month', timezone('UTC', rated_at))::DATE AS month
  FROM ratings WHERE rated_at IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
n AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size, count(*)::BIGINT AS n_users
FROM m JOIN c USING (user_id) JOIN n USING (cohort_month) GROUP BY 1, 2, 3
"""

EMPLOYEE_DEPARTMENT_HISTORY_SQL = r"""
WITH j AS (
  SELECT DISTINCT emp_no, dept_no, coalesce(
    CASE WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(hire_date, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(hire_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(hire_date, '%d/%m/%Y') END)::DATE AS day
  FROM employees WHERE emp_no IS NOT NULL AND dept_no IS NOT NULL),
m AS (
  SELECT * FROM j WHERE day IS NOT NULL
  QUALIFY dept_no IS DISTINCT FROM lag(dept_no) OVER (PARTITION BY emp_no ORDER BY day, dept_no))
SELECT emp_no, dept_no, day AS from_date, lead(day) OVER (PARTITION BY emp_no ORDER BY day, dept_no) AS to_date FROM m
"""
