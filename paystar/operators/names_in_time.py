"""The names that employees had at the end of a pay period.

An as-of join that never pairs all rows of an employee: payroll is first reduced to the
distinct days asked for. Those days and the extracts of an employee are put in one time
line, where each day takes the extract before it. The answers are joined back by employee
and day, so even an employee with very many payroll rows is spread over the days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.columns import CLEAN_ID_SQL, clean_id, period_date
from paystar.operators.records import names_by_extract

NAME_COLUMNS = ["LastName", "FirstName", "ExtractedAt"]


def names_on_days(days: DataFrame, employees: DataFrame) -> DataFrame:
    """For each (EmployeeID, day) the names of the latest extract taken before the day's end (UTC).

    ``days`` holds each pair once, without nulls. Pairs without so early an extract are left out.
    """
    extract = F.struct(*NAME_COLUMNS)
    asked = days.select("EmployeeID", F.timestamp_seconds((F.unix_date("day").cast("long") + 1) * 86400).alias("at"),
                        "day", F.lit(None).cast("struct<LastName:string,FirstName:string,ExtractedAt:timestamp>").alias("extract"))
    seen = names_by_extract(employees).select("EmployeeID", F.col("ExtractedAt").alias("at"),
                                              F.lit(None).cast("date").alias("day"), extract.alias("extract"))
    # at midnight the day that just ended comes first: an extract of that moment is too late for it
    order = Window.partitionBy("EmployeeID").orderBy("at", F.col("day").asc_nulls_last())
    return (asked.unionByName(seen).withColumn("extract", F.last("extract", ignorenulls=True).over(
                order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .where(F.col("day").isNotNull() & F.col("extract").isNotNull()).select("EmployeeID", "day", "extract.*"))


def employee_names_at_pay_period(pay: DataFrame, employees: DataFrame) -> DataFrame:
    """Every payroll row with the names its employee had when the pay period ended.

    Names are null if the period or the employee is unknown, or if no extract is that
    early. Repeated rows stay; later extracts change nothing.
    """
    rows = pay.select("SourceFile", "SourceLine", clean_id("EmployeeID").alias("EmployeeID"),
                      period_date("PayPeriod").alias("period_end"))
    dated = F.col("EmployeeID").isNotNull() & F.col("period_end").isNotNull()
    days = rows.where(dated).select("EmployeeID", F.col("period_end").alias("day")).distinct()
    named = names_on_days(days, employees).withColumnRenamed("day", "period_end")
    # rows without a period need no join, and would all meet in one task of it
    nameless = rows.where(~dated).select("*", *[F.lit(None).cast(employees.schema[c].dataType).alias(c) for c in NAME_COLUMNS])
    return rows.where(dated).join(named, ["EmployeeID", "period_end"], "left").select(nameless.columns).unionByName(nameless)


EMPLOYEE_NAMES_AT_PAY_PERIOD_SQL = f"""
WITH p AS (SELECT SourceFile, SourceLine, {CLEAN_ID_SQL.format(c='EmployeeID')} AS EmployeeID,
                  CASE WHEN regexp_full_match(PayPeriod, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN CAST(try_strptime(PayPeriod, '%Y-%m-%d') AS DATE) END AS period_end FROM pay_records),
e AS (SELECT {CLEAN_ID_SQL.format(c='EmployeeID')} AS EmployeeID, LastName, FirstName, ExtractedAt FROM employees),
seen AS (SELECT * FROM e WHERE EmployeeID IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY EmployeeID, ExtractedAt
                                    ORDER BY LastName NULLS LAST, FirstName NULLS LAST) = 1)
SELECT p.SourceFile, p.SourceLine, p.EmployeeID, p.period_end, s.LastName, s.FirstName, s.ExtractedAt
FROM p ASOF LEFT JOIN seen s
  ON p.EmployeeID = s.EmployeeID AND CAST(p.period_end + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' > s.ExtractedAt
"""
