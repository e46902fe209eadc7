"""Who works where: one master record per employee, and each department's movements by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .histories import EMPLOYEE_DEPARTMENT_HISTORY_SQL, calendar_day, department_stays

MERGED = ["birth_date", "first_name", "gender", "last_name"]


def master_records(emp: DataFrame) -> DataFrame:
    """One row per employee number from all of its rows, with the fields on which they disagree.

    Each field takes the value of most rows, then the greatest; the hire date is
    the earliest, the department that of the stay which hasn't ended. Values are
    counted before an employee's rows meet, so one number may hold many rows.
    """
    def name(column: str) -> Column:
        return F.nullif(F.trim(column), F.lit(""))

    values = {"birth_date": calendar_day("birth_date").cast("string"), "first_name": name("first_name"), "gender": F.col("gender"),
              "last_name": name("last_name"), "hire_date": calendar_day("hire_date").cast("string")}
    rows = emp.where(F.col("emp_no") != "emp_no").distinct()
    facts = rows.select("emp_no", F.inline(F.array(*[F.struct(F.lit(k).alias("field"), v.alias("value")) for k, v in values.items()])))
    votes = facts.groupBy("emp_no", "field", "value").agg(F.count(F.lit(1)).alias("n"))

    def given(field: str) -> Column:
        return (F.col("field") == field) & F.col("value").isNotNull()

    merged = votes.groupBy("emp_no").agg(
        *[F.max(F.when(given(f), F.struct("n", "value")))["value"].alias(f) for f in MERGED],
        F.min(F.when(given("hire_date"), F.col("value"))).alias("hire_date"),
        F.array_compact(F.array(*[F.when(F.count_if(given(f)) > 1, f) for f in MERGED])).alias("conflicts"),
    )
    current = department_stays(emp).where("to_date is null").select("emp_no", "dept_no")
    return merged.join(current, "emp_no", "left").select(
        "emp_no", "first_name", "last_name", "gender", F.col("birth_date").cast("date").alias("birth_date"),
        F.col("hire_date").cast("date").alias("hire_date"), "dept_no", "conflicts",
    )


def employee_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return master_records(read_table(spark, data_dir, "employees"))


def staff_movements(stays: DataFrame) -> DataFrame:
    """Hires, transfers in and out, and headcount per department and month, months without movements included.

    Stays are counted per department and month first; only those counts are put in order and carried over gaps.
    """
    first = F.row_number().over(Window.partitionBy("emp_no").orderBy("from_date", "dept_no")) == 1

    def change(day: str, hired: Column, moved_in: Column, moved_out: int) -> Column:
        return F.struct(F.trunc(day, "month").alias("month"), hired.cast("long").alias("hired"), moved_in.cast("long").alias("moved_in"),
                        F.lit(moved_out).cast("long").alias("moved_out"))

    begun = change("from_date", F.col("_first"), ~F.col("_first"), 0)
    ended = change("to_date", F.lit(0), F.lit(0), 1)
    changes = stays.withColumn("_first", first).select("dept_no", F.inline(F.array(begun, ended))).where("month is not null")
    moves = ["hired", "moved_in", "moved_out"]
    monthly = changes.groupBy("dept_no", "month").agg(*[F.sum(m).alias(m) for m in moves])
    last = F.broadcast(monthly.agg(F.max("month").alias("_last")))  # one row
    in_order = Window.partitionBy("dept_no").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), F.col("_last"))
    kept = monthly.crossJoin(last).select(
        "dept_no", F.col("month").alias("_month"), *moves, until.alias("_until"),
        F.sum(F.expr("hired + moved_in - moved_out")).over(in_order).alias("headcount"),
    )
    filled = kept.withColumn("month", F.explode(F.sequence("_month", "_until", F.expr("interval 1 month"))))
    here = F.col("month") == F.col("_month")
    return filled.select("dept_no", "month", *[F.when(here, F.col(m)).otherwise(0).alias(m) for m in moves], "headcount")


def department_staff_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff_movements(department_stays(read_table(spark, data_dir, "employees")))


# ---- DuckDB SQL stating what the queries above return -----------------------------------


def _day_sql(column: str) -> str:
    return f"""coalesce(
    CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({column}, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match({column}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({column}, '%d/%m/%Y') END)::DATE"""


def _vote_sql(field: str) -> str:
    return f"""(SELECT emp_no, {field}, count(*) OVER (PARTITION BY emp_no) AS kinds FROM v WHERE {field} IS NOT NULL GROUP BY emp_no, {field}
  QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY count(*) DESC, {field} DESC) = 1) AS {field}_vote"""


EMPLOYEE_MASTER_RECORDS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM employees WHERE emp_no <> 'emp_no'),
v AS (SELECT emp_no, nullif(trim(first_name, ' '), '') AS first_name, nullif(trim(last_name, ' '), '') AS last_name, gender,
             {_day_sql('birth_date')} AS birth_date, {_day_sql('hire_date')} AS hire_date FROM r),
h AS (SELECT emp_no, min(hire_date) AS hire_date FROM v GROUP BY emp_no),
s AS (SELECT emp_no, dept_no FROM ({EMPLOYEE_DEPARTMENT_HISTORY_SQL}) WHERE to_date IS NULL)
SELECT emp_no, first_name, last_name, gender, birth_date, hire_date, dept_no,
       list_filter([CASE WHEN birth_date_vote.kinds > 1 THEN 'birth_date' END, CASE WHEN first_name_vote.kinds > 1 THEN 'first_name' END,
                    CASE WHEN gender_vote.kinds > 1 THEN 'gender' END, CASE WHEN last_name_vote.kinds > 1 THEN 'last_name' END],
                   lambda x: x IS NOT NULL) AS conflicts
FROM h LEFT JOIN {' USING (emp_no) LEFT JOIN '.join(map(_vote_sql, MERGED))} USING (emp_no) LEFT JOIN s USING (emp_no)
"""

DEPARTMENT_STAFF_MOVEMENTS_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY emp_no ORDER BY from_date, dept_no) = 1 AS first FROM ({EMPLOYEE_DEPARTMENT_HISTORY_SQL})),
m AS (SELECT dept_no, unnest(generate_series(date_trunc('month', min(from_date)), (SELECT date_trunc('month', max(from_date)) FROM s), INTERVAL 1 MONTH))::DATE AS month
      FROM s GROUP BY dept_no)
SELECT dept_no, month,
       count(*) FILTER (WHERE first AND date_trunc('month', from_date) = month)::BIGINT AS hired,
       count(*) FILTER (WHERE NOT first AND date_trunc('month', from_date) = month)::BIGINT AS moved_in,
       count(*) FILTER (WHERE date_trunc('month', to_date) = month)::BIGINT AS moved_out,
       count(*) FILTER (WHERE date_trunc('month', from_date) <= month AND (to_date IS NULL OR date_trunc('month', to_date) > month))::BIGINT AS headcount
FROM m JOIN s USING (dept_no) GROUP BY dept_no, month
"""
