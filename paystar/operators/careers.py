"""Pay records followed through time: when spend became known, and how careers went."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.columns import CLEAN_ID_SQL, SPEND_SQL, clean_id, spend, zero
from paystar.operators.records import NATURAL_KEY

FROM_YEAR, TO_YEAR = 2015, 2024


def spend_ledger_by_landing_year(pay: DataFrame) -> DataFrame:
    """Each agency's spend of a fiscal year, booked to the calendar year (UTC) in which it became known.

    A record books its spend when it first lands, and each restatement books the difference.
    Rows without a complete key restate nothing. Repeated rows count once. The bookings of
    a fiscal year add up to the spend of its latest records.
    """
    rows = (pay.where(F.col("AgencyID").isNotNull() & F.col("FiscalYear").isNotNull())
            .select("FiscalYear", "PayrollNumber", "AgencyID", clean_id("EmployeeID").alias("clean_id"), "TitleCode",
                    "LandedAt", "SourceFile", "SourceLine", spend().alias("spend")).distinct())
    incomplete = F.col("PayrollNumber").isNull() | F.col("clean_id").isNull() | F.col("TitleCode").isNull()
    # an incomplete row is a record of its own, so such rows never meet in one group
    own = F.when(incomplete, F.struct("SourceFile", "SourceLine"))
    before = F.lag("spend").over(Window.partitionBy(*NATURAL_KEY, own).orderBy("LandedAt", "SourceFile", "SourceLine"))
    landed = F.year(F.date_from_unix_date(F.floor(F.unix_seconds("LandedAt") / 86400).cast("int")))
    return (rows.withColumn("before", before).groupBy("AgencyID", "FiscalYear", landed.alias("landed_year"))
            .agg(F.count_if(F.col("before").isNull()).alias("new_records"), F.count("before").alias("restatements"),
                 F.sum(F.col("spend") - F.coalesce("before", zero())).cast("decimal(38,2)").alias("booked")))


SPEND_LEDGER_BY_LANDING_YEAR_SQL = f"""
WITH r AS (SELECT DISTINCT FiscalYear, PayrollNumber, AgencyID, {CLEAN_ID_SQL.format(c='EmployeeID')} AS cid, TitleCode,
                  LandedAt, SourceFile, SourceLine, {SPEND_SQL} AS spend
           FROM pay_records WHERE AgencyID IS NOT NULL AND FiscalYear IS NOT NULL),
b AS (SELECT *, CASE WHEN PayrollNumber IS NOT NULL AND cid IS NOT NULL AND TitleCode IS NOT NULL THEN
          lag(spend) OVER (PARTITION BY FiscalYear, PayrollNumber, AgencyID, cid, TitleCode
                           ORDER BY LandedAt, SourceFile, SourceLine) END AS before FROM r)
SELECT AgencyID, FiscalYear, CAST(year(LandedAt AT TIME ZONE 'UTC') AS INTEGER) AS landed_year,
       COUNT(*) - COUNT(before) AS new_records, COUNT(before) AS restatements, SUM(spend - COALESCE(before, 0)) AS booked
FROM b GROUP BY ALL
"""


def employee_career_spells(pay: DataFrame, from_year: int = FROM_YEAR, to_year: int = TO_YEAR) -> DataFrame:
    """Runs of fiscal years in which an employee held a title at an agency, and how each ended.

    The ``outcome`` is 'current' if the run reaches ``to_year``, 'moved' if the employee was
    paid elsewhere in the following year, else 'left'. Rows are summed by year first, so
    later groups hold one row for each year at most.
    """
    held = ["EmployeeID", "AgencyID", "TitleCode"]
    years = (pay.where(F.col("FiscalYear").between(from_year, to_year))
             .select(clean_id("EmployeeID").alias("EmployeeID"), "AgencyID", "TitleCode", "FiscalYear", spend().alias("spend"))
             .dropna(subset=held).groupBy(*held, "FiscalYear").agg(F.sum("spend").alias("spend")))
    # all that follows is by employee and in this order, so the yearly sums are shuffled and sorted once more only
    years = years.repartition("EmployeeID").sortWithinPartitions(*held, "FiscalYear")
    job = Window.partitionBy(*held).orderBy("FiscalYear")
    so_far = job.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    year = F.col("FiscalYear")
    years = years.select("*", F.collect_set("FiscalYear").over(Window.partitionBy("EmployeeID")).alias("paid"),
                         F.coalesce(F.lag("FiscalYear").over(job) + 1 < year, F.lit(True)).alias("starts"),
                         F.coalesce(F.lead("FiscalYear").over(job) > year + 1, F.lit(True)).alias("ends"),
                         F.sum("spend").over(so_far).alias("total"))
    # a run's spend is the job's total so far less the total before the run
    spells = years.select(*held, "paid", "ends", year.alias("last_year"), "total",
                          F.last(F.when(F.col("starts"), year), ignorenulls=True).over(so_far).alias("first_year"),
                          F.last(F.when(F.col("starts"), F.col("total") - F.col("spend")), ignorenulls=True)
                          .over(so_far).alias("earlier")).where("ends")
    outcome = (F.when(F.col("last_year") == to_year, "current")
               .when(F.array_contains("paid", F.col("last_year") + 1), "moved").otherwise("left"))
    return spells.select(*held, "first_year", "last_year", outcome.alias("outcome"),
                         (F.col("total") - F.col("earlier")).cast("decimal(38,2)").alias("spend"))


EMPLOYEE_CAREER_SPELLS_SQL = f"""
WITH y AS (SELECT {CLEAN_ID_SQL.format(c='EmployeeID')} AS EmployeeID, AgencyID, TitleCode, FiscalYear, SUM({SPEND_SQL}) AS spend
           FROM pay_records WHERE FiscalYear BETWEEN {FROM_YEAR} AND {TO_YEAR} GROUP BY ALL),
k AS (SELECT *, FiscalYear - row_number() OVER (PARTITION BY EmployeeID, AgencyID, TitleCode ORDER BY FiscalYear) AS run
      FROM y WHERE EmployeeID IS NOT NULL AND AgencyID IS NOT NULL AND TitleCode IS NOT NULL),
s AS (SELECT EmployeeID, AgencyID, TitleCode, MIN(FiscalYear) AS first_year, MAX(FiscalYear) AS last_year, SUM(spend) AS spend
      FROM k GROUP BY EmployeeID, AgencyID, TitleCode, run)
SELECT EmployeeID, AgencyID, TitleCode, first_year, last_year,
       CASE WHEN last_year = {TO_YEAR} THEN 'current'
            WHEN EXISTS (SELECT 1 FROM k WHERE k.EmployeeID = s.EmployeeID AND k.FiscalYear = s.last_year + 1) THEN 'moved'
            ELSE 'left' END AS outcome, spend
FROM s
"""
