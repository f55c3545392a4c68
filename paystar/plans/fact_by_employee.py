"""The payroll fact stored by employee, so that joins and lookups by employee need no shuffle.

Rows of one employee lie in one bucket, in order. Tables with as many buckets on the same key
join bucket by bucket; a lookup of one employee reads one bucket. Rows without an ID
match no employee and would all fall into one bucket, so they have a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions.columns import CLEAN_ID_SQL, SPEND_SQL, spend
from paystar.operators.records import UPSERT_DIM_EMPLOYEE_SQL

ROWS_PER_BUCKET = 2_000_000  # some 100 MB of fact rows


def buckets_for(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """The number of buckets for a table of ``rows``: a power of two, so that tables of
    different size still join without a shuffle of the larger one."""
    return 1 << max(-(-rows // rows_per_bucket) - 1, 0).bit_length()


def store_by_employee(df: DataFrame, table: str, buckets: int) -> DataFrame:
    """Replace ``table`` with the rows of ``df`` that have an EmployeeID, in ``buckets`` sorted buckets."""
    (df.where(F.col("EmployeeID").isNotNull()).repartition(buckets, "EmployeeID")
     .write.mode("overwrite").bucketBy(buckets, "EmployeeID").sortBy("EmployeeID").saveAsTable(table))
    return df.sparkSession.table(table)


def store_fact_by_employee(spark: SparkSession, fact: DataFrame, employees: DataFrame, database: str,
                           buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Store the fact and an employee table with unique IDs by employee; return both.

    They are ``fact_by_employee`` and ``employee_by_id`` in ``database``;
    ``fact_without_employee`` takes the fact rows without an ID. A rerun replaces all three.
    """
    buckets = buckets or buckets_for(fact.count())
    (fact.where(F.col("EmployeeID").isNull()).write.mode("overwrite").saveAsTable(f"`{database}`.fact_without_employee"))
    return (store_by_employee(fact, f"`{database}`.fact_by_employee", buckets),
            store_by_employee(employees, f"`{database}`.employee_by_id", buckets))


def pay_by_employee(fact: DataFrame, employees: DataFrame) -> DataFrame:
    """Each paid employee's names, pay records, first and last fiscal year, and spend.

    Over tables of :func:`store_fact_by_employee` neither the sums nor the join shuffle.
    """
    totals = fact.groupBy("EmployeeID").agg(
        F.count(F.lit(1)).alias("pay_records"), F.min("FiscalYear").alias("first_year"),
        F.max("FiscalYear").alias("last_year"), F.sum(spend()).cast("decimal(38,2)").alias("spend"))
    return totals.join(employees, "EmployeeID", "left").select(
        "EmployeeID", "LastName", "FirstName", "pay_records", "first_year", "last_year", "spend")


PAY_BY_EMPLOYEE_SQL = f"""
SELECT p.EmployeeID, LastName, FirstName, pay_records, first_year, last_year, spend
FROM (SELECT {CLEAN_ID_SQL.format(c='EmployeeID')} AS EmployeeID, COUNT(*) AS pay_records, MIN(FiscalYear) AS first_year,
             MAX(FiscalYear) AS last_year, SUM({SPEND_SQL}) AS spend
      FROM pay_records GROUP BY 1) p
LEFT JOIN ({UPSERT_DIM_EMPLOYEE_SQL}) e ON p.EmployeeID = e.EmployeeID WHERE p.EmployeeID IS NOT NULL
"""
