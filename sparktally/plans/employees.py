"""Employee enrichment with department names, and checks of employee records.

Department codes match only as exact text. The department side is a lookup
file: Spark broadcasts it while it is small, and employee rows
stream through. A department holding a third of all employees therefore never
concentrates in one task; where a shuffle is unavoidable, aggregation happens
in two levels so hot keys are combined inside tasks first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import attach_group_head, positions
from ..operators.relational import (
    count_distinct_by,
    greatest_by_key,
    keep_last_by_key,
    union_tagged,
)
from ..sources.sinks import write_tsv
from ..sources.tables import EMPLOYEE_FIELDS, read_department_text, read_employee_text, read_table

OUTPUT = ["emp_no", "dept_no", "first_name", "gender", "dept_name"]
TSV_FIELDS = ["emp_no", "first_name", "gender", "dept_name"]
NOT_FOUND = "Not Found"
LOOKUP_CONF = "sparktally.lookup.departments"


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def _departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments")


def is_valid() -> Column:
    return F.col("emp_no").isNotNull() & F.col("dept_no").isNotNull()


def valid_employees(emp: DataFrame) -> DataFrame:
    return emp.where(is_valid())


def quarantined_employees(emp: DataFrame) -> DataFrame:
    """Rows missing emp_no or dept_no, with their reasons."""
    reasons = F.array_compact(
        F.array(
            F.when(F.col("emp_no").isNull(), F.lit("missing_emp_no")),
            F.when(F.col("dept_no").isNull(), F.lit("missing_dept_no")),
        )
    )
    return emp.where(~is_valid()).withColumn("reasons", reasons)


def department_lookup(departments: DataFrame, order: str = "line_no") -> DataFrame:
    """(dept_no, dept_name): the name on each code's last line; a NULL name stays NULL."""
    return keep_last_by_key(departments.select("dept_no", "dept_name", order), ["dept_no"], order).select(
        "dept_no", "dept_name"
    )


def department_codes(departments: DataFrame) -> DataFrame:
    return departments.select("dept_no").where(F.col("dept_no").isNotNull()).distinct()


def enrich_with_lookup(emp: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per valid employee row; 'Not Found' for unknown codes, '' for a NULL name."""
    marked = lookup.withColumn("_known", F.lit(True))
    joined = valid_employees(emp).join(marked, "dept_no", "left")
    name = F.when(F.col("_known").isNull(), F.lit(NOT_FOUND)).otherwise(
        F.coalesce(F.col("dept_name"), F.lit(""))
    )
    return joined.select("emp_no", "dept_no", "first_name", "gender", name.alias("dept_name"))


def enrich_unique(emp: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per (emp_no, dept_no): the greatest (first_name, gender) and the greatest name."""
    pairs = greatest_by_key(
        valid_employees(emp).select("emp_no", "dept_no", "first_name", "gender"),
        ["emp_no", "dept_no"],
        ["first_name", "gender"],
    )
    names = departments.groupBy("dept_no").agg(F.max("dept_name").alias("dept_name"))
    joined = pairs.join(names, "dept_no", "left")
    return joined.select(
        "emp_no", "dept_no", "first_name", "gender", F.coalesce("dept_name", F.lit("")).alias("dept_name")
    )


def enrich_pairs(emp: DataFrame, departments: DataFrame, strategy: str = "auto") -> DataFrame:
    """Inner equi-join: every valid employee row with every department row of its code.

    ``strategy="auto"`` leaves the join to Spark, which broadcasts a small department
    side; ``"merge"`` always sort-merges (both sides shuffled and sorted by code), where
    adaptive execution splits the partition of a hot department.
    """
    dept = departments.select("dept_no", "dept_name")
    if strategy == "merge":
        dept = dept.hint("merge")
    joined = valid_employees(emp).join(dept, "dept_no", "inner")
    return joined.select(
        "emp_no", "dept_no", "first_name", "gender", F.coalesce("dept_name", F.lit("")).alias("dept_name")
    )


# ---- queries ---------------------------------------------------------------------------

def load_department_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_lookup(_departments(spark, data_dir))


def enrich_by_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_with_lookup(_employees(spark, data_dir), department_lookup(_departments(spark, data_dir)))


def enrich_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_unique(_employees(spark, data_dir), _departments(spark, data_dir))


def enrich_by_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_pairs(_employees(spark, data_dir), _departments(spark, data_dir))


REASONS = ["missing_emp_no", "missing_dept_no", "unknown_dept_no", "header_row", "repeated_row"]


def employee_problem_counts(emp: DataFrame, departments: DataFrame) -> DataFrame:
    """(reason, n_rows) for all five reasons, zero when absent."""
    codes = department_codes(departments).withColumn("_known", F.lit(True))
    flagged = emp.join(codes, "dept_no", "left")
    counts = flagged.agg(
        F.count_if(F.col("emp_no").isNull()).alias("missing_emp_no"),
        F.count_if(F.col("dept_no").isNull()).alias("missing_dept_no"),
        F.count_if(F.col("dept_no").isNotNull() & F.col("_known").isNull()).alias("unknown_dept_no"),
        F.count_if(F.col("emp_no") == "emp_no").alias("header_row"),
    )
    # Copies of a row collapse inside each task before the shuffle.
    repeats = emp.groupBy(*EMPLOYEE_FIELDS).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_row")
    )
    both = counts.unionByName(
        repeats.select(*[F.lit(None).cast("bigint").alias(r) for r in REASONS[:4]], "repeated_row"),
        allowMissingColumns=True,
    ).agg(*[F.coalesce(F.sum(r), F.lit(0)).cast("bigint").alias(r) for r in REASONS])
    stack = "stack(5, " + ", ".join(f"'{r}', {r}" for r in REASONS) + ") as (reason, n_rows)"
    return both.selectExpr(stack)


def validate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_problem_counts(_employees(spark, data_dir), _departments(spark, data_dir))


def orphans(emp: DataFrame, departments: DataFrame) -> DataFrame:
    """(emp_no, dept_no, n_rows) for rows whose code is NULL or matches no department."""
    rows = emp.where(F.col("emp_no").isNotNull()).join(department_codes(departments), "dept_no", "left_anti")
    return rows.groupBy("emp_no", "dept_no").agg(F.count(F.lit(1)).alias("n_rows"))


def orphan_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphans(_employees(spark, data_dir), _departments(spark, data_dir))


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct employees per department code, 0 for departments without employees."""
    emp = _employees(spark, data_dir)
    lookup = department_lookup(_departments(spark, data_dir))
    counts = count_distinct_by(emp.where(F.col("dept_no").isNotNull()), ["dept_no"], "emp_no", "headcount")
    return lookup.join(counts, "dept_no", "left").select(
        "dept_no", "dept_name", F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount")
    )


def department_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    emp = _employees(spark, data_dir).join(department_codes(_departments(spark, data_dir)), "dept_no", "left_semi")
    return count_distinct_by(emp, ["dept_no", "gender"], "emp_no", "n_employees")


def multi_department_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees under two or more distinct codes, with the sorted codes."""
    pairs = valid_employees(_employees(spark, data_dir)).select("emp_no", "dept_no").distinct()
    per_emp = pairs.groupBy("emp_no").agg(
        F.count(F.lit(1)).alias("n_departments"), F.array_sort(F.collect_list("dept_no")).alias("departments")
    )
    return per_emp.where(F.col("n_departments") >= 2)


def employee_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """(emp_no, dept_no) pairs whose rows carry more than one (first_name, last_name) spelling.

    Counted in two levels, so a department holding a third of all rows is
    combined inside tasks first. NULL names count as a spelling of their own.
    """
    rows = valid_employees(_employees(spark, data_dir))
    spellings = rows.groupBy("emp_no", "dept_no", "first_name", "last_name").agg(F.count(F.lit(1)).alias("_n"))
    per_pair = spellings.groupBy("emp_no", "dept_no").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_name_variants")
    )
    return per_pair.where(F.col("n_name_variants") >= 2)


# Hire dates come as YYYY-MM-DD or DD/MM/YYYY; anything else has no year.
ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
DAY_FIRST_DATE = "^[0-9]{2}/[0-9]{2}/[0-9]{4}\\z"


def hire_year(col: str = "hire_date") -> Column:
    c = F.col(col)
    return (
        F.when(c.rlike(ISO_DATE), F.substring(c, 1, 4).cast("int"))
        .when(c.rlike(DAY_FIRST_DATE), F.substring(c, 7, 4).cast("int"))
    )


def department_hires_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct employees per known department and hire year (NULL year for missing or odd dates)."""
    emp = valid_employees(_employees(spark, data_dir)).join(
        department_codes(_departments(spark, data_dir)), "dept_no", "left_semi"
    )
    with_year = emp.select("dept_no", "emp_no", hire_year().alias("hire_year"))
    return count_distinct_by(with_year, ["dept_no", "hire_year"], "emp_no", "n_employees")


HEAD_ORDER = ["hire_date", "emp_no", "first_name", "last_name", "gender", "birth_date"]


def attach_group_head_query(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = valid_employees(_employees(spark, data_dir))
    out = attach_group_head(
        rows, "dept_no", HEAD_ORDER, head_cols=["emp_no", "first_name"], keep=["emp_no", "first_name", "hire_date"]
    )
    return out.select("dept_no", "emp_no", "first_name", "hire_date", "head_emp_no", "head_first_name")


GROUP_ORDER = ["emp_no", "first_name", "last_name", "gender", "birth_date", "hire_date"]


def sort_within_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secondary sort by department then employee fields, as positions within each department."""
    rows = valid_employees(_employees(spark, data_dir)).select("dept_no", *GROUP_ORDER)
    order = [F.col(c).asc_nulls_last() for c in GROUP_ORDER]
    ranked = positions(rows, order, groups=["dept_no"])
    return ranked.select("dept_no", "position", "emp_no", "first_name")


def composite_key_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (dept_no, emp_no) keys in two-part text order, rendered ``dept_no, emp_no``."""
    pairs = valid_employees(_employees(spark, data_dir)).select("dept_no", "emp_no").distinct()
    ranked = positions(pairs, [F.col("dept_no"), F.col("emp_no")])
    return ranked.select(
        "position", "dept_no", "emp_no", F.concat_ws(", ", "dept_no", "emp_no").alias("pair_text")
    )


def tagged_records(emp: DataFrame, departments: DataFrame) -> DataFrame:
    dept = departments.select(
        F.col("dept_no").alias("join_key"), F.coalesce("dept_name", F.lit("")).alias("payload")
    )
    fields = [F.coalesce(c, F.lit("")) for c in ["emp_no", "first_name", "gender"]]
    people = valid_employees(emp).select(
        F.col("dept_no").alias("join_key"), F.concat_ws("\t", *fields).alias("payload")
    )
    return union_tagged([(dept, "department"), (people, "employee")]).select("join_key", "tag", "payload")


def tagged_record_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged_records(_employees(spark, data_dir), _departments(spark, data_dir))


# ---- entry points ----------------------------------------------------------------------

def run_enrich_by_lookup(
    spark: SparkSession, employees_path: str, output_dir: str, quarantine_dir: str, lookup_path: str | None = None,
) -> None:
    """Enrich employee text records with names from the department lookup file.

    The lookup location comes from the argument or the ``sparktally.lookup.departments``
    setting. Output lines are ``emp_no<TAB>first_name<TAB>gender<TAB>dept_name``;
    rows that miss a key field go to ``quarantine_dir`` with their reasons. The job
    fails if either folder exists.
    """
    lookup_path = lookup_path or spark.conf.get(LOOKUP_CONF)
    emp = read_employee_text(spark, employees_path)
    lookup = department_lookup(read_department_text(spark, lookup_path), order="line_key")
    quarantined_employees(emp).write.mode("errorifexists").parquet(quarantine_dir)
    write_tsv(enrich_with_lookup(emp, lookup), TSV_FIELDS, output_dir)


def run_enrich_deduplicated(
    spark: SparkSession, employees_path: str, departments_path: str, output_dir: str, quarantine_dir: str,
) -> None:
    emp = read_employee_text(spark, employees_path)
    dept = read_department_text(spark, departments_path)
    quarantined_employees(emp).write.mode("errorifexists").parquet(quarantine_dir)
    write_tsv(enrich_unique(emp, dept), TSV_FIELDS, output_dir)


def run_enrich_by_merge(spark: SparkSession, employees_path: str, departments_path: str, output_dir: str) -> None:
    emp = read_employee_text(spark, employees_path)
    dept = read_department_text(spark, departments_path)
    write_tsv(enrich_pairs(emp, dept), TSV_FIELDS, output_dir)


def run_validate_employees(
    spark: SparkSession, employees_path: str, departments_path: str, output_root: str
) -> DataFrame:
    """Write ``quarantine`` (rows missing a key field, with reasons) and ``clean`` (the rest) tables.

    Inputs are Parquet tables; returns the per-reason counts.
    """
    emp = spark.read.parquet(employees_path)
    dept = spark.read.parquet(departments_path)
    quarantined_employees(emp).write.mode("errorifexists").parquet(f"{output_root}/quarantine")
    valid_employees(emp).write.mode("errorifexists").parquet(f"{output_root}/clean")
    return employee_problem_counts(emp, dept)



# ---- DuckDB SQL stating what the queries above return -----------------------------------

_VALID = "emp_no IS NOT NULL AND dept_no IS NOT NULL"

LOAD_DEPARTMENT_LOOKUP_SQL = """
SELECT dept_no, dept_name FROM departments
QUALIFY row_number() OVER (PARTITION BY dept_no ORDER BY line_no DESC) = 1
"""

ENRICH_BY_LOOKUP_SQL = f"""
WITH lk AS ({LOAD_DEPARTMENT_LOOKUP_SQL})
SELECT e.emp_no, e.dept_no, e.first_name, e.gender,
       CASE WHEN l.dept_no IS NULL THEN 'Not Found' ELSE coalesce(l.dept_name, '') END AS dept_name
FROM employees e LEFT JOIN lk l ON e.dept_no = l.dept_no
WHERE e.emp_no IS NOT NULL AND e.dept_no IS NOT NULL
"""

ENRICH_DEDUPLICATED_SQL = f"""
WITH p AS (SELECT emp_no, dept_no, first_name, gender FROM employees WHERE {_VALID}
           QUALIFY row_number() OVER (PARTITION BY emp_no, dept_no
                                      ORDER BY first_name DESC NULLS LAST, gender DESC NULLS LAST) = 1),
     d AS (SELECT dept_no, max(dept_name) AS dept_name FROM departments GROUP BY dept_no)
SELECT p.emp_no, p.dept_no, p.first_name, p.gender, coalesce(d.dept_name, '') AS dept_name
FROM p LEFT JOIN d USING (dept_no)
"""

ENRICH_BY_MERGE_SQL = f"""
SELECT e.emp_no, e.dept_no, e.first_name, e.gender, coalesce(d.dept_name, '') AS dept_name
FROM employees e JOIN departments d ON e.dept_no = d.dept_no
WHERE e.emp_no IS NOT NULL
"""

VALIDATE_EMPLOYEES_SQL = """
SELECT 'missing_emp_no' AS reason, (SELECT count(*) FROM employees WHERE emp_no IS NULL)::BIGINT AS n_rows
UNION ALL SELECT 'missing_dept_no', (SELECT count(*) FROM employees WHERE dept_no IS NULL)::BIGINT
UNION ALL SELECT 'unknown_dept_no', (SELECT count(*) FROM employees
                                     WHERE dept_no IS NOT NULL AND dept_no NOT IN (SELECT dept_no FROM departments))::BIGINT
UNION ALL SELECT 'header_row', (SELECT count(*) FROM employees WHERE emp_no = 'emp_no')::BIGINT
UNION ALL SELECT 'repeated_row', ((SELECT count(*) FROM employees)
                                  - (SELECT count(*) FROM (SELECT DISTINCT * FROM employees)))::BIGINT
"""

ORPHAN_EMPLOYEES_SQL = """
SELECT emp_no, dept_no, count(*)::BIGINT AS n_rows FROM employees
WHERE emp_no IS NOT NULL AND (dept_no IS NULL OR dept_no NOT IN (SELECT dept_no FROM departments))
GROUP BY emp_no, dept_no
"""

DEPARTMENT_HEADCOUNT_SQL = f"""
WITH lk AS ({LOAD_DEPARTMENT_LOOKUP_SQL}),
     hc AS (SELECT dept_no, count(DISTINCT emp_no) AS h FROM employees GROUP BY dept_no)
SELECT lk.dept_no, lk.dept_name, coalesce(h, 0)::BIGINT AS headcount FROM lk LEFT JOIN hc USING (dept_no)
"""

DEPARTMENT_GENDER_COUNTS_SQL = """
SELECT dept_no, gender, count(DISTINCT emp_no)::BIGINT AS n_employees FROM employees
WHERE emp_no IS NOT NULL AND dept_no IN (SELECT dept_no FROM departments)
GROUP BY dept_no, gender
"""

MULTI_DEPARTMENT_EMPLOYEES_SQL = f"""
SELECT emp_no, count(DISTINCT dept_no)::BIGINT AS n_departments, list_sort(list(DISTINCT dept_no)) AS departments
FROM employees WHERE {_VALID} GROUP BY emp_no HAVING count(DISTINCT dept_no) >= 2
"""

ATTACH_GROUP_HEAD_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY dept_no ORDER BY hire_date NULLS LAST, emp_no NULLS LAST,
                     first_name NULLS LAST, last_name NULLS LAST, gender NULLS LAST, birth_date NULLS LAST) AS rn
           FROM employees WHERE {_VALID}),
     h AS (SELECT dept_no, emp_no AS head_emp_no, first_name AS head_first_name FROM o WHERE rn = 1)
SELECT o.dept_no, o.emp_no, o.first_name, o.hire_date, h.head_emp_no, h.head_first_name
FROM o JOIN h USING (dept_no) WHERE rn > 1
"""

SORT_WITHIN_GROUPS_SQL = f"""
SELECT dept_no, row_number() OVER (PARTITION BY dept_no ORDER BY emp_no NULLS LAST, first_name NULLS LAST,
       last_name NULLS LAST, gender NULLS LAST, birth_date NULLS LAST, hire_date NULLS LAST) AS position,
       emp_no, first_name
FROM employees WHERE {_VALID}
"""

COMPOSITE_KEY_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY dept_no, emp_no) AS position, dept_no, emp_no,
       dept_no || ', ' || emp_no AS pair_text
FROM (SELECT DISTINCT dept_no, emp_no FROM employees WHERE {_VALID})
"""

EMPLOYEE_NAME_VARIANTS_SQL = f"""
SELECT emp_no, dept_no, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_name_variants
FROM (SELECT emp_no, dept_no, first_name, last_name, count(*) AS n FROM employees WHERE {_VALID}
      GROUP BY ALL)
GROUP BY emp_no, dept_no HAVING count(*) >= 2
"""

DEPARTMENT_HIRES_PER_YEAR_SQL = f"""
SELECT dept_no, hire_year, count(DISTINCT emp_no)::BIGINT AS n_employees FROM (
  SELECT dept_no, emp_no,
         CASE WHEN regexp_full_match(hire_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(substr(hire_date, 1, 4) AS INT)
              WHEN regexp_full_match(hire_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(substr(hire_date, 7, 4) AS INT)
         END AS hire_year
  FROM employees WHERE {_VALID} AND dept_no IN (SELECT dept_no FROM departments))
GROUP BY dept_no, hire_year
"""

TAGGED_RECORD_UNION_SQL = f"""
SELECT dept_no AS join_key, 'department' AS tag, coalesce(dept_name, '') AS payload FROM departments
UNION ALL
SELECT dept_no, 'employee',
       coalesce(emp_no, '') || chr(9) || coalesce(first_name, '') || chr(9) || coalesce(gender, '')
FROM employees WHERE {_VALID}
"""
