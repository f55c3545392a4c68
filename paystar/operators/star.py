"""The payroll star schema: fact, dimensions and the agency-by-title aggregate.

Each builder is a pure function from DataFrames to a DataFrame; writing is left
to the jobs in :mod:`paystar.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from paystar.functions.columns import (CLEAN_ID_SQL, START_DATE_SQL, clean_id,
                                       first_in_source_order, start_date,
                                       sum_or_zero)
from paystar.schemas import AGGREGATE_MEASURES, FACT_COLUMNS

AGGREGATE_SUM_TYPE = DecimalType(28, 2)


# --------------------------------------------------------------------- fact

def fact_payroll(pay: DataFrame) -> DataFrame:
    """FactPayroll_Table: one row per payroll row with its keys and six measures.

    Nothing is filtered or deduplicated; only the employee key is cleaned so
    that it matches the employee dimension.
    """
    return pay.select(clean_id("EmployeeID").alias("EmployeeID"),
                      *[c for c in FACT_COLUMNS if c != "EmployeeID"])


FACT_PAYROLL_SQL = f"""
SELECT {CLEAN_ID_SQL.format(c='EmployeeID')} AS EmployeeID, AgencyID, TitleCode,
       FiscalYear, PayrollNumber, BaseSalary, RegularHours, RegularGrossPaid,
       OTHours, TotalOTPaid, TotalOtherPay
FROM pay_records
"""


def preview_first_rows(pay: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` fact rows in source order, numbered from 1.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a
    merge of n rows, so no stage sorts the whole table.
    """
    first = pay.orderBy("LandedAt", "SourceFile", "SourceLine").limit(n)
    order = Window.orderBy("LandedAt", "SourceFile", "SourceLine")
    return (first.withColumn("position", F.row_number().over(order).cast("int"))
            .select("position", clean_id("EmployeeID").alias("EmployeeID"),
                    *[c for c in FACT_COLUMNS if c != "EmployeeID"]))


PREVIEW_FIRST_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY LandedAt, SourceFile, SourceLine) AS INTEGER) AS position,
       {CLEAN_ID_SQL.format(c='EmployeeID')} AS EmployeeID, AgencyID, TitleCode,
       FiscalYear, PayrollNumber, BaseSalary, RegularHours, RegularGrossPaid,
       OTHours, TotalOTPaid, TotalOtherPay
FROM pay_records
ORDER BY LandedAt, SourceFile, SourceLine
LIMIT 5
"""


# ---------------------------------------------------------------- aggregate

def payroll_aggregate(fact: DataFrame) -> DataFrame:
    """PayrollAggregate: five measures summed per agency and job title.

    Rows with a null key are dropped (the filter reaches the Parquet scan) and
    an all-null sum is 0. One hash aggregate with map-side partial sums, so a
    hot agency is combined before the shuffle.
    """
    return (fact.where(F.col("AgencyID").isNotNull() & F.col("TitleCode").isNotNull())
            .groupBy("AgencyID", "TitleCode")
            .agg(*[sum_or_zero(m, AGGREGATE_SUM_TYPE).alias(m)
                   for m in AGGREGATE_MEASURES]))


PAYROLL_AGGREGATE_SQL = """
SELECT AgencyID, TitleCode,
       CAST(COALESCE(SUM(BaseSalary), 0) AS DECIMAL(28,2)) AS BaseSalary,
       CAST(COALESCE(SUM(RegularGrossPaid), 0) AS DECIMAL(28,2)) AS RegularGrossPaid,
       CAST(COALESCE(SUM(TotalOTPaid), 0) AS DECIMAL(28,2)) AS TotalOTPaid,
       CAST(COALESCE(SUM(OTHours), 0) AS DECIMAL(28,2)) AS OTHours,
       CAST(COALESCE(SUM(TotalOtherPay), 0) AS DECIMAL(28,2)) AS TotalOtherPay
FROM pay_records
WHERE AgencyID IS NOT NULL AND TitleCode IS NOT NULL
GROUP BY AgencyID, TitleCode
"""


def payroll_totals(fact: DataFrame) -> DataFrame:
    """The aggregate under its documented names (regular gross pay left out)."""
    agg = payroll_aggregate(fact)
    return agg.select("AgencyID", "TitleCode",
                      F.col("BaseSalary").alias("TotalBaseSalary"),
                      F.col("OTHours").alias("TotalOTHours"),
                      "TotalOTPaid", "TotalOtherPay")


PAYROLL_TOTALS_SQL = """
SELECT AgencyID, TitleCode,
       CAST(COALESCE(SUM(BaseSalary), 0) AS DECIMAL(28,2)) AS TotalBaseSalary,
       CAST(COALESCE(SUM(OTHours), 0) AS DECIMAL(28,2)) AS TotalOTHours,
       CAST(COALESCE(SUM(TotalOTPaid), 0) AS DECIMAL(28,2)) AS TotalOTPaid,
       CAST(COALESCE(SUM(TotalOtherPay), 0) AS DECIMAL(28,2)) AS TotalOtherPay
FROM pay_records
WHERE AgencyID IS NOT NULL AND TitleCode IS NOT NULL
GROUP BY AgencyID, TitleCode
"""


# --------------------------------------------------------- master dimensions

def dim_agency(agencies: DataFrame) -> DataFrame:
    """DimAgency: the agency master published as it is (no dedup, no trim)."""
    return agencies.select("AgencyID", "AgencyName")


DIM_AGENCY_SQL = "SELECT AgencyID, AgencyName FROM agencies"


def dim_title(titles: DataFrame) -> DataFrame:
    """DimTitle: the job title master published as it is."""
    return titles.select("TitleCode", "TitleDescription")


DIM_TITLE_SQL = "SELECT TitleCode, TitleDescription FROM job_titles"


# -------------------------------------------------------- employee dimension

def employee_fields(pay: DataFrame) -> DataFrame:
    """Employee ID, start date text and borough of each payroll row, as stored."""
    return pay.select("EmployeeID", "AgencyStartDate", "WorkLocationBorough")


def distinct_employee_fields(pay: DataFrame) -> DataFrame:
    """Distinct (EmployeeID, AgencyStartDate, WorkLocationBorough) triples, uncleaned."""
    return employee_fields(pay).distinct()


DISTINCT_EMPLOYEE_FIELDS_SQL = """
SELECT DISTINCT EmployeeID, AgencyStartDate, WorkLocationBorough FROM pay_records
"""


def _paid_employees(pay: DataFrame) -> DataFrame:
    return pay.select(clean_id("EmployeeID").alias("EmployeeID"), "AgencyStartDate",
                      "WorkLocationBorough", "LandedAt", "SourceFile",
                      "SourceLine").where(F.col("EmployeeID").isNotNull())


def employee_earliest_start_date(pay: DataFrame) -> DataFrame:
    """Earliest parseable start date per clean employee ID (null if none parses)."""
    return (_paid_employees(pay).groupBy("EmployeeID")
            .agg(F.min(start_date("AgencyStartDate")).alias("AgencyStartDate")))


EMPLOYEE_EARLIEST_START_DATE_SQL = f"""
SELECT {CLEAN_ID_SQL.format(c='EmployeeID')} AS EmployeeID,
       MIN({START_DATE_SQL.format(c='AgencyStartDate')}) AS AgencyStartDate
FROM pay_records
WHERE {CLEAN_ID_SQL.format(c='EmployeeID')} IS NOT NULL
GROUP BY 1
"""


def employee_first_borough(pay: DataFrame) -> DataFrame:
    """First non-null work borough per clean employee ID in source order."""
    return (_paid_employees(pay).groupBy("EmployeeID")
            .agg(first_in_source_order("WorkLocationBorough").alias("WorkLocationBorough")))


EMPLOYEE_FIRST_BOROUGH_SQL = f"""
SELECT {CLEAN_ID_SQL.format(c='EmployeeID')} AS EmployeeID,
       arg_min(WorkLocationBorough, (LandedAt, SourceFile, SourceLine))
         FILTER (WHERE WorkLocationBorough IS NOT NULL) AS WorkLocationBorough
FROM pay_records
WHERE {CLEAN_ID_SQL.format(c='EmployeeID')} IS NOT NULL
GROUP BY 1
"""


def employee_payroll_attributes(pay: DataFrame, text_min: bool = False) -> DataFrame:
    """Per clean employee ID: start date and first borough, in one aggregate.

    ``text_min`` keeps the start date as the smallest raw text (parity with a
    source that never parsed the column) instead of the earliest real date.
    """
    start = (F.min("AgencyStartDate") if text_min
             else F.min(start_date("AgencyStartDate")))
    return (_paid_employees(pay).groupBy("EmployeeID")
            .agg(start.alias("AgencyStartDate"),
                 first_in_source_order("WorkLocationBorough").alias("WorkLocationBorough")))


def dim_employee(employees: DataFrame, pay: DataFrame, text_min: bool = False) -> DataFrame:
    """DimEmployee: every master row with its earliest start date and first borough.

    The payroll side is aggregated to one row per employee before the join, so
    the left join keeps the master's row count; unpaid employees get nulls and
    payroll-only employees are left out.
    """
    master = employees.select(clean_id("EmployeeID").alias("EmployeeID"),
                              "LastName", "FirstName")
    attrs = employee_payroll_attributes(pay, text_min)
    return (master.join(attrs, "EmployeeID", "left")
            .select("EmployeeID", "LastName", "FirstName", "AgencyStartDate",
                    "WorkLocationBorough"))


_EMP_ATTRS_SQL = """
WITH paid AS (
  SELECT {clean} AS EmployeeID, AgencyStartDate, WorkLocationBorough,
         LandedAt, SourceFile, SourceLine
  FROM pay_records WHERE {clean} IS NOT NULL
), attrs AS (
  SELECT EmployeeID, MIN({start}) AS AgencyStartDate,
         arg_min(WorkLocationBorough, (LandedAt, SourceFile, SourceLine))
           FILTER (WHERE WorkLocationBorough IS NOT NULL) AS WorkLocationBorough
  FROM paid GROUP BY EmployeeID
)
SELECT m.EmployeeID, m.LastName, m.FirstName, a.AgencyStartDate, a.WorkLocationBorough
FROM (SELECT {clean} AS EmployeeID, LastName, FirstName FROM employees) m
LEFT JOIN attrs a ON m.EmployeeID = a.EmployeeID
"""
DIM_EMPLOYEE_SQL = _EMP_ATTRS_SQL.format(
    clean=CLEAN_ID_SQL.format(c="EmployeeID"),
    start=START_DATE_SQL.format(c="AgencyStartDate"))
DIM_EMPLOYEE_TEXT_MIN_SQL = _EMP_ATTRS_SQL.format(
    clean=CLEAN_ID_SQL.format(c="EmployeeID"), start="AgencyStartDate")


# ------------------------------------------------ dimensions from payroll

def dim_agency_from_payroll(pay: DataFrame) -> DataFrame:
    """Agency dimension derived from payroll: first non-null name per agency."""
    return (pay.where(F.col("AgencyID").isNotNull()).groupBy("AgencyID")
            .agg(first_in_source_order("AgencyName").alias("AgencyName")))


DIM_AGENCY_FROM_PAYROLL_SQL = """
SELECT AgencyID,
       arg_min(AgencyName, (LandedAt, SourceFile, SourceLine))
         FILTER (WHERE AgencyName IS NOT NULL) AS AgencyName
FROM pay_records WHERE AgencyID IS NOT NULL GROUP BY AgencyID
"""


def dim_title_from_payroll(pay: DataFrame) -> DataFrame:
    """Title dimension derived from payroll, for when the title master is missing."""
    return (pay.where(F.col("TitleCode").isNotNull()).groupBy("TitleCode")
            .agg(first_in_source_order("TitleDescription").alias("TitleDescription")))


DIM_TITLE_FROM_PAYROLL_SQL = """
SELECT TitleCode,
       arg_min(TitleDescription, (LandedAt, SourceFile, SourceLine))
         FILTER (WHERE TitleDescription IS NOT NULL) AS TitleDescription
FROM pay_records WHERE TitleCode IS NOT NULL GROUP BY TitleCode
"""


def dim_employee_from_payroll(pay: DataFrame) -> DataFrame:
    """Employee dimension from payroll alone.

    Names come from the employee's first row in source order, the start date
    is the earliest parseable one, and the borough the first non-null one.
    """
    paid = pay.withColumn("EmployeeID", clean_id("EmployeeID")).where(
        F.col("EmployeeID").isNotNull())
    first_row = F.min(F.struct(F.col("LandedAt").alias("o1"), F.col("SourceFile").alias("o2"),
                               F.col("SourceLine").alias("o3"), F.col("LastName"),
                               F.col("FirstName")))
    return (paid.groupBy("EmployeeID")
            .agg(first_row.alias("first"),
                 F.min(start_date("AgencyStartDate")).alias("AgencyStartDate"),
                 first_in_source_order("WorkLocationBorough").alias("WorkLocationBorough"))
            .select("EmployeeID", F.col("first.LastName").alias("LastName"),
                    F.col("first.FirstName").alias("FirstName"), "AgencyStartDate",
                    "WorkLocationBorough"))


DIM_EMPLOYEE_FROM_PAYROLL_SQL = f"""
WITH paid AS (
  SELECT {CLEAN_ID_SQL.format(c='EmployeeID')} AS EmployeeID, * EXCLUDE (EmployeeID)
  FROM pay_records
)
SELECT EmployeeID,
       arg_min_null(LastName, (LandedAt, SourceFile, SourceLine)) AS LastName,
       arg_min_null(FirstName, (LandedAt, SourceFile, SourceLine)) AS FirstName,
       MIN({START_DATE_SQL.format(c='AgencyStartDate')}) AS AgencyStartDate,
       arg_min(WorkLocationBorough, (LandedAt, SourceFile, SourceLine))
         FILTER (WHERE WorkLocationBorough IS NOT NULL) AS WorkLocationBorough
FROM paid WHERE EmployeeID IS NOT NULL GROUP BY EmployeeID
"""
