"""How many different people were paid over any span of years, from stored summaries.

Each agency and fiscal year has one sketch of the employee IDs paid. Sketches merge: those
of several years or agencies together estimate how many distinct people they cover, so
payroll is not read again. Adding the same rows twice changes nothing, which makes
updates safe to repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions.columns import clean_id
from paystar.plans.versioned import VersionedTable

#: 2**14 registers: a standard error of 0.8 percent, in at most 16 KB for each agency and year.
SKETCH_SIZE = 14


def headcount_sketches(pay: DataFrame) -> DataFrame:
    """AgencyID, FiscalYear and the ``people`` paid, as a sketch. Rows without a key part are left out."""
    rows = pay.select("AgencyID", "FiscalYear", clean_id("EmployeeID").alias("id")).dropna()
    return rows.groupBy("AgencyID", "FiscalYear").agg(F.hll_sketch_agg("id", SKETCH_SIZE).alias("people"))


def update_headcounts(spark: SparkSession, pay: DataFrame, root: str) -> DataFrame:
    """Add payroll rows to the summaries stored under ``root`` and return all of them."""
    table = VersionedTable(spark, root)
    new, stored = headcount_sketches(pay), table.read()
    if stored is not None:
        new = stored.unionByName(new).groupBy("AgencyID", "FiscalYear").agg(F.hll_union_agg("people").alias("people"))
    table.commit(new)
    return table.read()


def _spans(years: Column) -> Column:
    """Every span of an array of (FiscalYear, people) in order, with its estimated people."""
    def until(first: Column, i: Column) -> Column:
        rest = F.slice(years, i + 1, F.size(years))
        return F.transform(rest, lambda last, j: F.struct(
            first["FiscalYear"].alias("from_year"), last["FiscalYear"].alias("to_year"),
            F.hll_sketch_estimate(F.aggregate(F.slice(rest, F.lit(1), j + 1), first["people"],
                                              lambda a, b: F.hll_union(a, b["people"]))).cast("double").alias("employees_approx")))
    return F.flatten(F.transform(years, until))


def headcount_over_any_years(sketches: DataFrame) -> DataFrame:
    """Estimated distinct people for every agency and span of its fiscal years; AgencyID null: all agencies.

    A group holds one small sketch for each fiscal year at most.
    """
    every = sketches.groupBy("FiscalYear").agg(F.hll_union_agg("people").alias("people"))
    both = sketches.unionByName(every.withColumn("AgencyID", F.lit(None).cast("long")))
    return (both.groupBy("AgencyID").agg(F.array_sort(F.collect_list(F.struct("FiscalYear", "people"))).alias("years"))
            .select("AgencyID", F.inline(_spans(F.col("years")))))
