"""Reports that follow payroll spend over time: by pay period, by restatement, by who is paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.columns import clean_id, period_date, spend


def _total(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)")


def pay_period_spend_by_agency(pay: DataFrame) -> DataFrame:
    """Each agency's spend by the month in which pay periods end, and since July.

    Rows without an agency or a real PayPeriod date are left out. The fiscal
    year is the month's own (July to June, named by the June year).
    """
    months = (pay.select("AgencyID", F.trunc(period_date(), "month").alias("period_month"), spend().alias("spend"))
              .where(F.col("AgencyID").isNotNull() & F.col("period_month").isNotNull())
              .groupBy("AgencyID", "period_month")
              .agg(F.count(F.lit(1)).alias("rows"), _total("spend").alias("spend"))
              .withColumn("FiscalYear", F.year(F.add_months("period_month", 6))))
    so_far = (Window.partitionBy("AgencyID", "FiscalYear").orderBy("period_month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.select("AgencyID", "period_month", "FiscalYear", "rows", "spend",
                         F.sum("spend").over(so_far).cast("decimal(38,2)").alias("spend_to_date"))


def restatement_impact_by_agency_year(pay: DataFrame) -> DataFrame:
    """Spend change between the first and the latest version of restated pay records.

    A record is known by fiscal year, payroll number, agency, employee and
    title; repeated rows are one version. First and latest go by (LandedAt,
    SourceFile, SourceLine), found in one aggregate.
    """
    key = ["FiscalYear", "PayrollNumber", "AgencyID", "clean_id", "TitleCode"]
    order = ["LandedAt", "SourceFile", "SourceLine"]
    rows = pay.withColumn("clean_id", clean_id()).dropna(subset=key)
    version = F.struct(*order, spend().alias("spend"))
    restated = (rows.groupBy(*key).agg(F.min(version).alias("first"), F.max(version).alias("latest"))
                .where("first != latest"))
    return (restated.groupBy("AgencyID", "FiscalYear")
            .agg(F.count(F.lit(1)).alias("restated_records"), _total("first.spend").alias("first_spend"),
                 _total("latest.spend").alias("latest_spend"))
            .withColumn("spend_change", (F.col("latest_spend") - F.col("first_spend")).cast("decimal(38,2)")))


def spend_change_drivers_by_agency_year(pay: DataFrame) -> DataFrame:
    """Each agency's spend change from the year before, by employees who joined, left or stayed.

    Payroll is read and reduced once to spend by agency, employee and year. Each such sum
    is set against the one of the year before, and counts as left in a year that has none.
    """
    spent = (pay.select("AgencyID", "FiscalYear", clean_id().alias("employee"), spend().alias("spend"))
             .dropna(subset=["AgencyID", "FiscalYear"])
             .groupBy("AgencyID", "employee", "FiscalYear").agg(F.sum("spend").alias("spend")))
    by_year = Window.partitionBy("AgencyID", "employee").orderBy("FiscalYear")
    year, following = F.col("FiscalYear"), F.col("FiscalYear") + 1
    before = F.when(F.lag(following).over(by_year) == year, F.lag("spend").over(by_year))
    paid = F.struct(year.alias("year"), F.col("spend").alias("now"), F.col("before").alias("before"))
    gone = F.struct(following.alias("year"), F.lit(None).cast("decimal(38,2)").alias("now"), F.col("spend").alias("before"))
    people = (spent.select("*", before.alias("before"), F.lead("FiscalYear").over(by_year).alias("next"))
              .select("AgencyID", "employee",
                      F.inline(F.when(F.col("next") == following, F.array(paid)).otherwise(F.array(paid, gone)))))
    known = F.col("employee").isNotNull()
    joined = known & F.col("before").isNull()
    left = known & F.col("now").isNull()
    stayed = known & F.col("now").isNotNull() & F.col("before").isNotNull()
    change = F.coalesce("now", F.lit(0)) - F.coalesce("before", F.lit(0))
    return (people.groupBy("AgencyID", F.col("year").alias("FiscalYear"))
            .agg(F.count("now").alias("own"), F.count("before").alias("prior"),
                 F.count_if(joined).alias("joiners"), F.count_if(left).alias("leavers"),
                 F.count_if(stayed).alias("stayers"), _total(F.when(joined, F.col("now"))).alias("joiner_spend"),
                 _total(F.when(left, F.col("before"))).alias("leaver_spend"),
                 _total(F.when(stayed, change)).alias("stayer_change"),
                 _total(F.when(~known, change)).alias("unidentified_change"), _total(change).alias("change"))
            .where("own > 0 AND prior > 0").drop("own", "prior"))
