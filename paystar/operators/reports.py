"""Payroll reports over the landed rows.

Every report is a grouped aggregate with map-side partial aggregation, so hot
agencies or titles are combined before the shuffle. Shares of a grand total
take the total as a scalar subquery over the checkpointed per-key result,
rather than a window over all rows (which would gather every row into one
partition) or a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from paystar.functions.columns import (CLEAN_ID_SQL, SPEND_SQL, START_DATE_SQL,
                                       SUM_TYPE, clean_borough, clean_id,
                                       period_date, spend, start_date,
                                       sum_or_zero)
from paystar.operators.joins import broadcast_if_small, lookup_join
from paystar.schemas import FACT_COLUMNS
from paystar.session import ensure_default_checkpoint_dir

MONEY = DecimalType(18, 2)


def _with_share(df: DataFrame, part: str = "spend") -> DataFrame:
    """Add ``share`` = part / total of part over all rows, as DOUBLE (null when
    the total is 0).

    ``df`` is a per-key aggregate (one row per agency, title or borough). It
    is materialised once with a reliable checkpoint, so the payroll rows are
    scanned once; the total is a scalar subquery over that small result,
    referenced once through ``try_divide``.
    """
    ensure_default_checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    total = df.select(F.sum(part).cast("double")).scalar()
    return df.withColumn("share", F.try_divide(F.col(part).cast("double"), total))


# ------------------------------------------------------------ spend reports

def master_agency_names(agencies: DataFrame) -> DataFrame:
    """One name per agency ID: the smallest non-null name by code point."""
    return agencies.groupBy("AgencyID").agg(F.min("AgencyName").alias("AgencyName"))


def master_title_descriptions(titles: DataFrame) -> DataFrame:
    """One description per title code: the smallest non-null one by code point."""
    return titles.groupBy("TitleCode").agg(F.min("TitleDescription").alias("TitleDescription"))


def spend_by_agency(pay: DataFrame, agencies: DataFrame) -> DataFrame:
    """Rows, spend and share of total spend per agency, with the master name."""
    per_agency = (pay.where(F.col("AgencyID").isNotNull()).groupBy("AgencyID")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       sum_or_zero(spend()).alias("spend")))
    named = lookup_join(per_agency, master_agency_names(agencies), "AgencyID")
    return _with_share(named.select("AgencyID", "AgencyName", "rows", "spend"))


SPEND_BY_AGENCY_SQL = f"""
WITH g AS (
  SELECT AgencyID, COUNT(*) AS rows, CAST(SUM({SPEND_SQL}) AS DECIMAL(38,2)) AS spend
  FROM pay_records WHERE AgencyID IS NOT NULL GROUP BY AgencyID
), m AS (SELECT AgencyID, MIN(AgencyName) AS AgencyName FROM agencies GROUP BY AgencyID)
SELECT g.AgencyID, m.AgencyName, g.rows, g.spend,
       CASE WHEN SUM(g.spend) OVER () <> 0
            THEN CAST(g.spend AS DOUBLE) / CAST(SUM(g.spend) OVER () AS DOUBLE) END AS share
FROM g LEFT JOIN m ON g.AgencyID = m.AgencyID
"""


def spend_by_title(pay: DataFrame, titles: DataFrame) -> DataFrame:
    """Rows, spend and share of total spend per job title, with the master text."""
    per_title = (pay.where(F.col("TitleCode").isNotNull()).groupBy("TitleCode")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      sum_or_zero(spend()).alias("spend")))
    named = lookup_join(per_title, master_title_descriptions(titles), "TitleCode")
    return _with_share(named.select("TitleCode", "TitleDescription", "rows", "spend"))


SPEND_BY_TITLE_SQL = f"""
WITH g AS (
  SELECT TitleCode, COUNT(*) AS rows, CAST(SUM({SPEND_SQL}) AS DECIMAL(38,2)) AS spend
  FROM pay_records WHERE TitleCode IS NOT NULL GROUP BY TitleCode
), m AS (SELECT TitleCode, MIN(TitleDescription) AS TitleDescription FROM job_titles GROUP BY TitleCode)
SELECT g.TitleCode, m.TitleDescription, g.rows, g.spend,
       CASE WHEN SUM(g.spend) OVER () <> 0
            THEN CAST(g.spend AS DOUBLE) / CAST(SUM(g.spend) OVER () AS DOUBLE) END AS share
FROM g LEFT JOIN m ON g.TitleCode = m.TitleCode
"""


def borough_spend_share(pay: DataFrame) -> DataFrame:
    """Rows, spend and share of total spend per (cleaned) work borough."""
    per_borough = (pay.groupBy(clean_borough().alias("borough"))
                   .agg(F.count(F.lit(1)).alias("rows"),
                        sum_or_zero(spend()).alias("spend")))
    return _with_share(per_borough)


BOROUGH_SPEND_SHARE_SQL = f"""
WITH g AS (
  SELECT NULLIF(upper(regexp_replace(WorkLocationBorough, '^[\\s\\v\\x{{85}}\\p{{Z}}]+|[\\s\\v\\x{{85}}\\p{{Z}}]+$', '', 'g')), '') AS borough,
         COUNT(*) AS rows, CAST(SUM({SPEND_SQL}) AS DECIMAL(38,2)) AS spend
  FROM pay_records GROUP BY 1
)
SELECT borough, rows, spend,
       CASE WHEN SUM(spend) OVER () <> 0
            THEN CAST(spend AS DOUBLE) / CAST(SUM(spend) OVER () AS DOUBLE) END AS share
FROM g
"""


def spend_by_agency_year(pay: DataFrame) -> DataFrame:
    """Rows, distinct employees, spend and overtime pay per agency and fiscal year."""
    return (pay.where(F.col("AgencyID").isNotNull() & F.col("FiscalYear").isNotNull())
            .groupBy("AgencyID", "FiscalYear")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(clean_id()).alias("employees"),
                 sum_or_zero(spend()).alias("spend"),
                 sum_or_zero("TotalOTPaid").alias("ot_paid")))


SPEND_BY_AGENCY_YEAR_SQL = f"""
SELECT AgencyID, FiscalYear, COUNT(*) AS rows,
       COUNT(DISTINCT {CLEAN_ID_SQL.format(c='EmployeeID')}) AS employees,
       CAST(SUM({SPEND_SQL}) AS DECIMAL(38,2)) AS spend,
       CAST(COALESCE(SUM(TotalOTPaid), 0) AS DECIMAL(38,2)) AS ot_paid
FROM pay_records WHERE AgencyID IS NOT NULL AND FiscalYear IS NOT NULL
GROUP BY AgencyID, FiscalYear
"""


def spend_change_by_agency_year(pay: DataFrame) -> DataFrame:
    """Year-over-year spend change per agency.

    The window's frame holds exactly the year before, so a missing year gives null
    rather than the nearest earlier year.
    """
    yearly = (pay.where(F.col("AgencyID").isNotNull() & F.col("FiscalYear").isNotNull())
              .groupBy("AgencyID", "FiscalYear")
              .agg(sum_or_zero(spend()).alias("spend")))
    year_before = Window.partitionBy("AgencyID").orderBy("FiscalYear").rangeBetween(-1, -1)
    change = F.col("spend") - F.col("prior_spend")
    return yearly.withColumn("prior_spend", F.max("spend").over(year_before)).select(
        "AgencyID", "FiscalYear", "spend", "prior_spend", change.cast(SUM_TYPE).alias("change"),
        F.when(F.col("prior_spend") != 0,
               change.cast("double") / F.col("prior_spend").cast("double")).alias("change_ratio"))


SPEND_CHANGE_BY_AGENCY_YEAR_SQL = f"""
WITH y AS (
  SELECT AgencyID, FiscalYear, CAST(SUM({SPEND_SQL}) AS DECIMAL(38,2)) AS spend
  FROM pay_records WHERE AgencyID IS NOT NULL AND FiscalYear IS NOT NULL
  GROUP BY AgencyID, FiscalYear
)
SELECT a.AgencyID, a.FiscalYear, a.spend, p.spend AS prior_spend,
       CAST(a.spend - p.spend AS DECIMAL(38,2)) AS change,
       CASE WHEN p.spend <> 0 THEN CAST(a.spend - p.spend AS DOUBLE) / CAST(p.spend AS DOUBLE) END
         AS change_ratio
FROM y a LEFT JOIN y p ON a.AgencyID = p.AgencyID AND a.FiscalYear - 1 = p.FiscalYear
"""


def pay_rollup_agency_title_year(pay: DataFrame) -> DataFrame:
    """Spend subtotals per (agency, title, year), (agency, title), agency and overall.

    ``rollup`` expands each row once per level and aggregates all four levels
    in a single partial/final hash aggregate.
    """
    keyed = pay.where(F.col("AgencyID").isNotNull() & F.col("TitleCode").isNotNull()
                      & F.col("FiscalYear").isNotNull())
    rolled = (keyed.rollup("AgencyID", "TitleCode", "FiscalYear")
              .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("rows"),
                   sum_or_zero(spend()).alias("spend")))
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1)
             .when(F.col("gid") == 3, 2).otherwise(3))
    return rolled.select("AgencyID", "TitleCode", "FiscalYear",
                         level.cast("int").alias("level"), "rows", "spend")


PAY_ROLLUP_AGENCY_TITLE_YEAR_SQL = f"""
SELECT AgencyID, TitleCode, FiscalYear,
       CAST(CASE GROUPING(AgencyID, TitleCode, FiscalYear) WHEN 0 THEN 0 WHEN 1 THEN 1
            WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       COUNT(*) AS rows, CAST(SUM({SPEND_SQL}) AS DECIMAL(38,2)) AS spend
FROM pay_records
WHERE AgencyID IS NOT NULL AND TitleCode IS NOT NULL AND FiscalYear IS NOT NULL
GROUP BY ROLLUP (AgencyID, TitleCode, FiscalYear)
"""


# --------------------------------------------------------- overtime reports

def overtime_by_borough_year(pay: DataFrame) -> DataFrame:
    """Overtime hours, overtime pay and employees per borough and fiscal year."""
    return (pay.where(F.col("FiscalYear").isNotNull())
            .groupBy(clean_borough().alias("borough"), "FiscalYear")
            .agg(F.count(F.lit(1)).alias("rows"),
                 sum_or_zero("OTHours").alias("ot_hours"),
                 sum_or_zero("TotalOTPaid").alias("ot_paid"),
                 F.count_distinct(clean_id()).alias("employees")))


OVERTIME_BY_BOROUGH_YEAR_SQL = f"""
SELECT NULLIF(upper(regexp_replace(WorkLocationBorough, '^[\\s\\v\\x{{85}}\\p{{Z}}]+|[\\s\\v\\x{{85}}\\p{{Z}}]+$', '', 'g')), '') AS borough,
       FiscalYear, COUNT(*) AS rows,
       CAST(COALESCE(SUM(OTHours), 0) AS DECIMAL(38,2)) AS ot_hours,
       CAST(COALESCE(SUM(TotalOTPaid), 0) AS DECIMAL(38,2)) AS ot_paid,
       COUNT(DISTINCT {CLEAN_ID_SQL.format(c='EmployeeID')}) AS employees
FROM pay_records WHERE FiscalYear IS NOT NULL GROUP BY 1, 2
"""


def top_overtime_earners(pay: DataFrame, k: int = 10, salt_buckets: int = 16) -> DataFrame:
    """The k highest overtime earners per agency and fiscal year, ties at the cut kept.

    rank = 1 + employees in the same agency-year with strictly more overtime pay.
    Amounts are ranked, not employees, so that the many who share one (mostly zero)
    are a single row. Amounts are first ranked within hash buckets, of which only
    those with fewer than k employees above them survive; everything above a
    survivor survives too, so the final rank is exact.
    """
    group = ["AgencyID", "FiscalYear"]
    per_employee = (pay.select(*group, clean_id().alias("EmployeeID"), "TotalOTPaid")
                    .where(F.col("AgencyID").isNotNull() & F.col("FiscalYear").isNotNull()
                           & F.col("EmployeeID").isNotNull())
                    .groupBy(*group, "EmployeeID")
                    .agg(sum_or_zero("TotalOTPaid").alias("ot_paid")))

    def above(*keys: str) -> Column:
        higher = Window.partitionBy(*keys).orderBy(F.desc("ot_paid")).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(higher), F.lit(0))
    ranked = (per_employee.groupBy(*group, "ot_paid").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("bucket", F.pmod(F.xxhash64("ot_paid"), F.lit(salt_buckets)))
              .withColumn("above", above(*group, "bucket")).where(F.col("above") < k)
              .withColumn("rank", (above(*group) + 1).cast("int")).where(F.col("rank") <= k))
    return (per_employee.join(ranked.select(*group, "ot_paid", "rank"), [*group, "ot_paid"])
            .select(*group, "EmployeeID", "ot_paid", "rank"))


TOP_OVERTIME_EARNERS_SQL = f"""
WITH e AS (
  SELECT AgencyID, FiscalYear, {CLEAN_ID_SQL.format(c='EmployeeID')} AS EmployeeID,
         CAST(COALESCE(SUM(TotalOTPaid), 0) AS DECIMAL(38,2)) AS ot_paid
  FROM pay_records
  WHERE AgencyID IS NOT NULL AND FiscalYear IS NOT NULL
    AND {CLEAN_ID_SQL.format(c='EmployeeID')} IS NOT NULL
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY AgencyID, FiscalYear ORDER BY ot_paid DESC) AS INTEGER) AS rank
  FROM e
)
SELECT AgencyID, FiscalYear, EmployeeID, ot_paid, rank FROM r WHERE rank <= 10
"""


def negative_adjustments_by_agency(pay: DataFrame) -> DataFrame:
    """Per agency: rows with a negative overtime or other-pay value, and the
    sums of only the negative values of each column."""
    def neg(c):
        return F.when(F.col(c) < 0, F.col(c))
    is_negative = (F.col("OTHours") < 0) | (F.col("TotalOTPaid") < 0) | (F.col("TotalOtherPay") < 0)
    return (pay.where(F.col("AgencyID").isNotNull()).groupBy("AgencyID")
            .agg(F.count(F.when(is_negative, 1)).alias("negative_rows"),
                 sum_or_zero(neg("OTHours")).alias("negative_ot_hours"),
                 sum_or_zero(neg("TotalOTPaid")).alias("negative_ot_paid"),
                 sum_or_zero(neg("TotalOtherPay")).alias("negative_other_pay"))
            .where(F.col("negative_rows") > 0))


NEGATIVE_ADJUSTMENTS_BY_AGENCY_SQL = """
SELECT AgencyID,
       COUNT(*) FILTER (WHERE OTHours < 0 OR TotalOTPaid < 0 OR TotalOtherPay < 0) AS negative_rows,
       CAST(COALESCE(SUM(OTHours) FILTER (WHERE OTHours < 0), 0) AS DECIMAL(38,2)) AS negative_ot_hours,
       CAST(COALESCE(SUM(TotalOTPaid) FILTER (WHERE TotalOTPaid < 0), 0) AS DECIMAL(38,2)) AS negative_ot_paid,
       CAST(COALESCE(SUM(TotalOtherPay) FILTER (WHERE TotalOtherPay < 0), 0) AS DECIMAL(38,2)) AS negative_other_pay
FROM pay_records WHERE AgencyID IS NOT NULL GROUP BY AgencyID
HAVING COUNT(*) FILTER (WHERE OTHours < 0 OR TotalOTPaid < 0 OR TotalOtherPay < 0) > 0
"""


# -------------------------------------------------------- employee reports

def _employee_agency_years(pay: DataFrame) -> DataFrame:
    return (pay.select(clean_id().alias("EmployeeID"), "AgencyID", "FiscalYear")
            .where(F.col("EmployeeID").isNotNull() & F.col("AgencyID").isNotNull()
                   & F.col("FiscalYear").isNotNull()))


def multi_agency_employees(pay: DataFrame) -> DataFrame:
    """Employees paid by two or more agencies within one fiscal year."""
    return (_employee_agency_years(pay).groupBy("EmployeeID", "FiscalYear")
            .agg(F.array_sort(F.collect_set("AgencyID")).alias("agency_ids"))
            .select("EmployeeID", "FiscalYear",
                    F.size("agency_ids").cast("long").alias("agency_count"), "agency_ids")
            .where(F.col("agency_count") >= 2))


MULTI_AGENCY_EMPLOYEES_SQL = f"""
SELECT {CLEAN_ID_SQL.format(c='EmployeeID')} AS EmployeeID, FiscalYear,
       COUNT(DISTINCT AgencyID) AS agency_count,
       list_sort(list(DISTINCT AgencyID)) AS agency_ids
FROM pay_records
WHERE {CLEAN_ID_SQL.format(c='EmployeeID')} IS NOT NULL AND AgencyID IS NOT NULL
  AND FiscalYear IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(DISTINCT AgencyID) >= 2
"""


def employee_pay_history(pay: DataFrame) -> DataFrame:
    """Per employee and fiscal year: rows, agencies and pay totals."""
    return (pay.withColumn("EmployeeID", clean_id())
            .where(F.col("EmployeeID").isNotNull() & F.col("FiscalYear").isNotNull())
            .groupBy("EmployeeID", "FiscalYear")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("AgencyID").alias("agencies"),
                 sum_or_zero("RegularGrossPaid").alias("regular_gross"),
                 sum_or_zero("TotalOTPaid").alias("ot_paid"),
                 sum_or_zero("TotalOtherPay").alias("other_pay"),
                 sum_or_zero(spend()).alias("spend")))


EMPLOYEE_PAY_HISTORY_SQL = f"""
SELECT {CLEAN_ID_SQL.format(c='EmployeeID')} AS EmployeeID, FiscalYear, COUNT(*) AS rows,
       COUNT(DISTINCT AgencyID) AS agencies,
       CAST(COALESCE(SUM(RegularGrossPaid), 0) AS DECIMAL(38,2)) AS regular_gross,
       CAST(COALESCE(SUM(TotalOTPaid), 0) AS DECIMAL(38,2)) AS ot_paid,
       CAST(COALESCE(SUM(TotalOtherPay), 0) AS DECIMAL(38,2)) AS other_pay,
       CAST(SUM({SPEND_SQL}) AS DECIMAL(38,2)) AS spend
FROM pay_records
WHERE {CLEAN_ID_SQL.format(c='EmployeeID')} IS NOT NULL AND FiscalYear IS NOT NULL
GROUP BY 1, 2
"""


def agency_transfers(pay: DataFrame) -> DataFrame:
    """Employees moving from agency a to agency b between years y-1 and y.

    a left (paid in y-1, not in y) and b joined (paid in y, not in y-1). Both show
    in an employee's ordered years at an agency; the agencies left and joined in
    one year, at most a few, are then paired.
    """
    year = F.col("FiscalYear")
    years = Window.partitionBy("EmployeeID", "AgencyID").orderBy("FiscalYear")
    present = (_employee_agency_years(pay).distinct()
               .withColumn("before", F.lag("FiscalYear").over(years))
               .withColumn("after", F.lead("FiscalYear").over(years)))
    joined = F.when(~F.col("before").eqNullSafe(year - 1),
                    F.struct(year.alias("year"), F.col("AgencyID").alias("to_agency"),
                             F.lit(None).cast("long").alias("from_agency")))
    left = F.when(~F.col("after").eqNullSafe(year + 1),
                  F.struct((year + 1).alias("year"), F.lit(None).cast("long").alias("to_agency"),
                           F.col("AgencyID").alias("from_agency")))
    moves = (present.select("EmployeeID", F.inline(F.array_compact(F.array(joined, left))))
             .groupBy("EmployeeID", "year")
             .agg(F.collect_list("from_agency").alias("left"), F.collect_list("to_agency").alias("joined")))
    return (moves.select("year", "joined", F.explode("left").alias("from_agency"))
            .select("from_agency", F.explode("joined").alias("to_agency"), F.col("year").alias("FiscalYear"))
            .groupBy("from_agency", "to_agency", "FiscalYear").agg(F.count(F.lit(1)).alias("employees")))


AGENCY_TRANSFERS_SQL = f"""
WITH p AS (
  SELECT DISTINCT {CLEAN_ID_SQL.format(c='EmployeeID')} AS e, AgencyID AS a, FiscalYear AS y
  FROM pay_records
  WHERE {CLEAN_ID_SQL.format(c='EmployeeID')} IS NOT NULL AND AgencyID IS NOT NULL
    AND FiscalYear IS NOT NULL
), l AS (
  SELECT e, a, y + 1 AS y FROM p
  WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.e = p.e AND q.a = p.a AND q.y = p.y + 1)
), j AS (
  SELECT e, a, y FROM p
  WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.e = p.e AND q.a = p.a AND q.y = p.y - 1)
)
SELECT l.a AS from_agency, j.a AS to_agency, CAST(j.y AS INTEGER) AS FiscalYear,
       COUNT(DISTINCT j.e) AS employees
FROM l JOIN j ON l.e = j.e AND l.y = j.y
GROUP BY 1, 2, 3
"""


# ----------------------------------------------------------- title reports

def pay_basis_mix_by_title(pay: DataFrame) -> DataFrame:
    """Rows per pay basis for each title, flagging titles that mix rate units."""
    basis = F.col("PayBasis")
    return (pay.where(F.col("TitleCode").isNotNull()).groupBy("TitleCode")
            .agg(F.count(F.when(basis == "per Annum", 1)).alias("per_annum"),
                 F.count(F.when(basis == "per Day", 1)).alias("per_day"),
                 F.count(F.when(basis == "per Hour", 1)).alias("per_hour"),
                 F.count(F.when(basis.isNull() | ~basis.isin("per Annum", "per Day", "per Hour"),
                                1)).alias("other"),
                 (F.count_distinct(basis) > 1).alias("mixed")))


PAY_BASIS_MIX_BY_TITLE_SQL = """
SELECT TitleCode,
       COUNT(*) FILTER (WHERE PayBasis = 'per Annum') AS per_annum,
       COUNT(*) FILTER (WHERE PayBasis = 'per Day') AS per_day,
       COUNT(*) FILTER (WHERE PayBasis = 'per Hour') AS per_hour,
       COUNT(*) FILTER (WHERE PayBasis IS NULL OR PayBasis NOT IN ('per Annum', 'per Day', 'per Hour')) AS other,
       COUNT(DISTINCT PayBasis) > 1 AS mixed
FROM pay_records WHERE TitleCode IS NOT NULL GROUP BY TitleCode
"""


def _annual_salaries(pay: DataFrame) -> DataFrame:
    return pay.where((F.col("PayBasis") == "per Annum") & F.col("TitleCode").isNotNull()
                     & F.col("BaseSalary").isNotNull()).select("TitleCode", "BaseSalary")


def salary_percentiles_by_title(pay: DataFrame, bucket_width: int = 1000) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of annual base salary per title.

    The nearest-rank value at p is the smallest v with at least ceil(p * n)
    values <= v. To find it without sorting a whole title in one task:
    salaries are counted per distinct value, the counts are rolled up into
    fixed-width value buckets, a running count over the (few) buckets of each
    title locates the bucket holding the target rank, and only that bucket's
    distinct values are scanned in order. A bucket spans ``bucket_width``
    currency units, so it holds at most ``bucket_width * 100`` distinct values
    however many rows share them.
    """
    values = (_annual_salaries(pay).groupBy("TitleCode", "BaseSalary")
              .agg(F.count(F.lit(1)).alias("c"))
              .withColumn("bucket", F.floor(F.col("BaseSalary") / bucket_width)))
    buckets = (values.groupBy("TitleCode", "bucket")
               .agg(F.sum("c").alias("bc"), F.min("BaseSalary").alias("bmin"),
                    F.max("BaseSalary").alias("bmax")))
    by_title = Window.partitionBy("TitleCode")
    running = by_title.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    buckets = (buckets.withColumn("cum_end", F.sum("bc").over(running))
               .withColumn("n", F.sum("bc").over(by_title))
               .withColumn("cum_start", F.col("cum_end") - F.col("bc")))
    # ceil(p * n) in exact integer arithmetic for p = 0.5 and p = 0.9
    targets = {"p50": (F.col("n") + 1) / 2, "p90": (F.col("n") * 9 + 9) / 10}
    picks = []
    for name, rank in targets.items():
        k = F.floor(rank)
        hit = (buckets.where((F.col("cum_start") < k) & (k <= F.col("cum_end")))
               .select("TitleCode", "bucket", (k - F.col("cum_start")).alias("k_in"),
                       F.lit(name).alias("p")))
        picks.append(hit)
    wanted = picks[0].unionByName(picks[1])
    in_bucket = Window.partitionBy("TitleCode", "bucket", "p").orderBy("BaseSalary") \
        .rowsBetween(Window.unboundedPreceding, 0)
    located = (values.join(wanted, ["TitleCode", "bucket"])
               .withColumn("cum", F.sum("c").over(in_bucket))
               .where(F.col("cum") >= F.col("k_in"))
               .groupBy("TitleCode").pivot("p", ["p50", "p90"]).agg(F.min("BaseSalary")))
    summary = buckets.groupBy("TitleCode").agg(F.sum("bc").alias("rows"),
                                               F.min("bmin").alias("min_salary"),
                                               F.max("bmax").alias("max_salary"))
    return (summary.join(located, "TitleCode")
            .select("TitleCode", "rows", F.col("min_salary").cast(MONEY).alias("min_salary"),
                    F.col("p50").cast(MONEY).alias("p50"), F.col("p90").cast(MONEY).alias("p90"),
                    F.col("max_salary").cast(MONEY).alias("max_salary")))


SALARY_PERCENTILES_BY_TITLE_SQL = """
WITH v AS (
  SELECT TitleCode, BaseSalary,
         row_number() OVER (PARTITION BY TitleCode ORDER BY BaseSalary) AS rn,
         COUNT(*) OVER (PARTITION BY TitleCode) AS n
  FROM pay_records
  WHERE PayBasis = 'per Annum' AND TitleCode IS NOT NULL AND BaseSalary IS NOT NULL
)
SELECT TitleCode, MAX(n) AS rows, MIN(BaseSalary) AS min_salary,
       MIN(BaseSalary) FILTER (WHERE rn = (n + 1) // 2) AS p50,
       MIN(BaseSalary) FILTER (WHERE rn = (9 * n + 9) // 10) AS p90,
       MAX(BaseSalary) AS max_salary
FROM v GROUP BY TitleCode
"""


def approx_pay_quantiles_by_title(pay: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile annual base salary per title.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions; relative rank error is about 1 / accuracy.
    """
    q = F.percentile_approx(F.col("BaseSalary").cast("double"), [0.5, 0.9], accuracy)
    return (_annual_salaries(pay).groupBy("TitleCode")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("TitleCode", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_distinct_employees_by_agency(pay: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clean employee IDs per agency."""
    return (pay.select("AgencyID", clean_id().alias("EmployeeID"))
            .where(F.col("AgencyID").isNotNull() & F.col("EmployeeID").isNotNull())
            .groupBy("AgencyID")
            .agg(F.approx_count_distinct("EmployeeID", rsd).cast("double")
                 .alias("employees_approx")))


# ------------------------------------------------------------ other reports

def leave_status_by_agency_year(pay: DataFrame) -> DataFrame:
    """Row counts per leave status as of June 30, one column per status."""
    status = F.col("LeaveStatusasofJune30")
    known = {"active": "ACTIVE", "ceased": "CEASED", "on_leave": "ON LEAVE",
             "on_separation_leave": "ON SEPARATION LEAVE"}
    counts = [F.count(F.when(status == v, 1)).alias(k) for k, v in known.items()]
    other = F.count(F.when(status.isNull() | ~status.isin(*known.values()), 1)).alias("other")
    return (pay.where(F.col("AgencyID").isNotNull() & F.col("FiscalYear").isNotNull())
            .groupBy("AgencyID", "FiscalYear").agg(*counts, other))


LEAVE_STATUS_BY_AGENCY_YEAR_SQL = """
SELECT AgencyID, FiscalYear,
       COUNT(*) FILTER (WHERE LeaveStatusasofJune30 = 'ACTIVE') AS active,
       COUNT(*) FILTER (WHERE LeaveStatusasofJune30 = 'CEASED') AS ceased,
       COUNT(*) FILTER (WHERE LeaveStatusasofJune30 = 'ON LEAVE') AS on_leave,
       COUNT(*) FILTER (WHERE LeaveStatusasofJune30 = 'ON SEPARATION LEAVE') AS on_separation_leave,
       COUNT(*) FILTER (WHERE LeaveStatusasofJune30 IS NULL OR LeaveStatusasofJune30 NOT IN
         ('ACTIVE', 'CEASED', 'ON LEAVE', 'ON SEPARATION LEAVE')) AS other
FROM pay_records WHERE AgencyID IS NOT NULL AND FiscalYear IS NOT NULL
GROUP BY AgencyID, FiscalYear
"""


def late_arriving_records(pay: DataFrame) -> DataFrame:
    """Per fiscal year: rows, rows landed on or after July 1 of the next year
    (00:00 UTC, whatever the session time zone), and the first and last
    landing times."""
    landed = F.col("LandedAt")
    cutoff = F.try_make_timestamp(F.col("FiscalYear") + 1, F.lit(7), F.lit(1), F.lit(0),
                                  F.lit(0), F.lit(0), F.lit("UTC"))
    return (pay.where(F.col("FiscalYear").isNotNull()).groupBy("FiscalYear")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(landed >= cutoff, 1)).alias("late_rows"),
                 F.min(landed).alias("first_landed"), F.max(landed).alias("last_landed")))


LATE_ARRIVING_RECORDS_SQL = """
SELECT FiscalYear, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE LandedAt >= make_timestamptz(FiscalYear + 1, 7, 1, 0, 0, 0, 'UTC')) AS late_rows,
       MIN(LandedAt) AS first_landed, MAX(LandedAt) AS last_landed
FROM pay_records WHERE FiscalYear IS NOT NULL GROUP BY FiscalYear
"""


def year_from_period(pay: DataFrame) -> DataFrame:
    """Calendar year of each row's pay period end date (null when not a date)."""
    return pay.select("SourceFile", "SourceLine", "PayPeriod",
                      F.year(period_date("PayPeriod")).cast("int").alias("PeriodYear"))


YEAR_FROM_PERIOD_SQL = """
SELECT SourceFile, SourceLine, PayPeriod,
       CAST(year(CASE WHEN regexp_full_match(PayPeriod, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(PayPeriod, '%Y-%m-%d') END) AS INTEGER) AS PeriodYear
FROM pay_records
"""


def latest_employee_names(employees: DataFrame) -> DataFrame:
    """Per clean employee ID, the names on its latest extract row.

    Ties on the extract time go to the smallest last name, then first name
    (nulls last). Written as a partial ``min`` over an ordering struct.
    """
    e = employees.select(clean_id().alias("EmployeeID"), "LastName", "FirstName",
                         "ExtractedAt").where(F.col("EmployeeID").isNotNull())
    pick = F.min(F.struct((-F.unix_micros("ExtractedAt")).alias("t"),
                          F.col("LastName").isNull().alias("ln_null"), F.col("LastName"),
                          F.col("FirstName").isNull().alias("fn_null"), F.col("FirstName"),
                          F.col("ExtractedAt")))
    return (e.groupBy("EmployeeID").agg(pick.alias("p"))
            .select("EmployeeID", "p.LastName", "p.FirstName", "p.ExtractedAt"))


def with_agency_name(df: DataFrame, agencies: DataFrame) -> DataFrame:
    """Left lookup of the master agency name on any table with AgencyID."""
    return lookup_join(df, master_agency_names(agencies), "AgencyID")


def with_title_description(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Left lookup of the master title description on any table with TitleCode."""
    return lookup_join(df, master_title_descriptions(titles), "TitleCode")


def with_employee(df: DataFrame, employee_attributes: DataFrame) -> DataFrame:
    """Left join of employee attributes (one row per clean EmployeeID) onto a
    table keyed by clean EmployeeID. The attribute table grows with the
    data, so the planner picks the join (sort-merge, AQE splits skew)."""
    return df.join(employee_attributes, "EmployeeID", "left")


def fact_enriched(pay: DataFrame, employees: DataFrame, agencies: DataFrame,
                  titles: DataFrame) -> DataFrame:
    """The fact with agency name, title description and employee names.

    Each lookup is first reduced to one row per key, so the row count stays
    the fact's. The agency and title lookups are broadcast after a size
    check; the employee lookup grows with the data and is joined by the
    planner (sort-merge, with AQE splitting a skewed key).
    """
    fact = pay.select(clean_id().alias("EmployeeID"),
                      *[c for c in FACT_COLUMNS if c != "EmployeeID"])
    out = with_title_description(with_agency_name(fact, agencies), titles)
    out = with_employee(out, latest_employee_names(employees).drop("ExtractedAt"))
    return out.select(*FACT_COLUMNS, "AgencyName", "TitleDescription", "LastName", "FirstName")


FACT_ENRICHED_SQL = f"""
WITH f AS (
  SELECT {CLEAN_ID_SQL.format(c='EmployeeID')} AS EmployeeID, AgencyID, TitleCode, FiscalYear,
         PayrollNumber, BaseSalary, RegularHours, RegularGrossPaid, OTHours, TotalOTPaid, TotalOtherPay
  FROM pay_records
), a AS (SELECT AgencyID, MIN(AgencyName) AS AgencyName FROM agencies GROUP BY AgencyID),
t AS (SELECT TitleCode, MIN(TitleDescription) AS TitleDescription FROM job_titles GROUP BY TitleCode),
e AS (
  SELECT EmployeeID, LastName, FirstName FROM (
    SELECT {CLEAN_ID_SQL.format(c='EmployeeID')} AS EmployeeID, LastName, FirstName,
           row_number() OVER (PARTITION BY {CLEAN_ID_SQL.format(c='EmployeeID')}
                              ORDER BY ExtractedAt DESC, LastName ASC NULLS LAST,
                                       FirstName ASC NULLS LAST) AS rn
    FROM employees WHERE {CLEAN_ID_SQL.format(c='EmployeeID')} IS NOT NULL) WHERE rn = 1
)
SELECT f.*, a.AgencyName, t.TitleDescription, e.LastName, e.FirstName
FROM f LEFT JOIN a ON f.AgencyID = a.AgencyID LEFT JOIN t ON f.TitleCode = t.TitleCode
LEFT JOIN e ON f.EmployeeID = e.EmployeeID
"""


def sample_pay_records_for_audit(pay: DataFrame, fraction: float = 0.01,
                                 seed: int = 20240701) -> DataFrame:
    """A reproducible Bernoulli sample of payroll rows (each copy drawn on its own).

    Chance comes from a hash of the row's landing position, its copy number and the
    seed, so the sample does not depend on how the input is split. Rows of one position
    are copies, so positions alone are counted and drawn; whole rows are read for those drawn.
    """
    position = ["SourceFile", "SourceLine"]

    def drawn(copy):
        return F.pmod(F.xxhash64(*position, copy, F.lit(seed)), F.lit(1 << 40)) / (1 << 40) < fraction
    draws = (pay.groupBy(*position).agg(F.count(F.lit(1)).alias("copies"))
             .select(*position, F.filter(F.sequence(F.lit(1).cast("long"), "copies"), drawn).alias("drawn"))
             .where(F.size("drawn") > 0))
    rows = lookup_join(pay, draws, position, "inner").dropDuplicates(position)
    return rows.withColumn("drawn", F.explode("drawn")).select(*pay.columns)


def overtime_anomaly_flags(pay: DataFrame, z_threshold: float = 3.0,
                           min_peers: int = 5) -> DataFrame:
    """Score each row's overtime against peers with the same title, year and pay basis.

    Peer statistics (rows, mean and standard deviation of overtime hours and
    of overtime pay) come from one grouped aggregate, which is materialised
    with a reliable checkpoint; it has one row per peer group, so after a
    size check it is broadcast back to the rows and the rows are never
    shuffled by a (possibly very skewed) peer key. The score is the larger of
    the two z-scores. Rows are flagged when the score reaches
    ``z_threshold`` in a peer group of at least ``min_peers`` rows.
    """
    peer_keys = ["TitleCode", "FiscalYear", "PayBasis"]
    rows = pay.select("SourceFile", "SourceLine", clean_id().alias("EmployeeID"), "AgencyID",
                      *peer_keys, "OTHours", "TotalOTPaid")
    stats = (rows.groupBy(*peer_keys)
             .agg(F.count(F.lit(1)).alias("peer_rows"),
                  F.avg(F.col("OTHours").cast("double")).alias("peer_mean_ot_hours"),
                  F.stddev_samp(F.col("OTHours").cast("double")).alias("peer_std_ot_hours"),
                  F.avg(F.col("TotalOTPaid").cast("double")).alias("peer_mean_ot_paid"),
                  F.stddev_samp(F.col("TotalOTPaid").cast("double")).alias("peer_std_ot_paid")))
    ensure_default_checkpoint_dir(pay.sparkSession)
    stats = broadcast_if_small(stats.checkpoint(eager=True))
    joined = rows.join(stats, [rows[k].eqNullSafe(stats[k]) for k in peer_keys], "left") \
        .drop(*[stats[k] for k in peer_keys])

    def z(value, mean, std):
        return F.when(F.col(std) > 0, (F.col(value).cast("double") - F.col(mean)) / F.col(std))
    scored = (joined.withColumn("z_ot_hours", z("OTHours", "peer_mean_ot_hours", "peer_std_ot_hours"))
              .withColumn("z_ot_paid", z("TotalOTPaid", "peer_mean_ot_paid", "peer_std_ot_paid"))
              .withColumn("score", F.greatest("z_ot_hours", "z_ot_paid")))
    flagged = F.coalesce((F.col("score") >= z_threshold) & (F.col("peer_rows") >= min_peers),
                         F.lit(False))
    return scored.withColumn("flagged", flagged).select(
        "SourceFile", "SourceLine", "EmployeeID", "AgencyID", *peer_keys, "OTHours",
        "TotalOTPaid", "peer_rows", "peer_mean_ot_hours", "peer_std_ot_hours",
        "z_ot_hours", "z_ot_paid", "score", "flagged")



# ------------------------------------------------------- workforce reports

def overtime_share_by_title_year(pay: DataFrame) -> DataFrame:
    """Per job title and fiscal year: rows, gross pay (spend), overtime pay and
    the share of gross pay that is overtime (DOUBLE, null when gross is 0).

    Points at titles whose pay depends on overtime.
    """
    per = (pay.where(F.col("TitleCode").isNotNull() & F.col("FiscalYear").isNotNull())
           .groupBy("TitleCode", "FiscalYear")
           .agg(F.count(F.lit(1)).alias("rows"), sum_or_zero(spend()).alias("gross_pay"),
                sum_or_zero("TotalOTPaid").alias("ot_paid")))
    return per.withColumn("ot_share", F.try_divide(F.col("ot_paid").cast("double"),
                                                   F.col("gross_pay").cast("double")))


OVERTIME_SHARE_BY_TITLE_YEAR_SQL = f"""
SELECT TitleCode, FiscalYear, COUNT(*) AS rows,
       CAST(SUM({SPEND_SQL}) AS DECIMAL(38,2)) AS gross_pay,
       CAST(COALESCE(SUM(TotalOTPaid), 0) AS DECIMAL(38,2)) AS ot_paid,
       CASE WHEN SUM({SPEND_SQL}) <> 0
            THEN CAST(COALESCE(SUM(TotalOTPaid), 0) AS DOUBLE) / CAST(SUM({SPEND_SQL}) AS DOUBLE)
       END AS ot_share
FROM pay_records WHERE TitleCode IS NOT NULL AND FiscalYear IS NOT NULL
GROUP BY TitleCode, FiscalYear
"""


def employee_tenure_by_agency_year(pay: DataFrame) -> DataFrame:
    """Per agency and fiscal year: employees paid, how many have a known start
    date, their average tenure in years at June 30 of the fiscal year, and how
    many started within that fiscal year (July 1 to June 30). Employees whose known
    start lies after that June 30 are counted apart and left out of the average.

    An employee's start date is the earliest parseable one over all their payroll
    rows, including those without an agency or year.
    """
    known = (pay.select("AgencyID", "FiscalYear", clean_id().alias("EmployeeID"), start_date().alias("start"))
             .where(F.col("EmployeeID").isNotNull())
             .groupBy("EmployeeID", "AgencyID", "FiscalYear").agg(F.min("start").alias("start")))
    present = (known.withColumn("start", F.min("start").over(Window.partitionBy("EmployeeID")))
               .where(F.col("AgencyID").isNotNull() & F.col("FiscalYear").isNotNull()))
    year_end = F.make_date(F.col("FiscalYear"), F.lit(6), F.lit(30))
    year_start = F.make_date(F.col("FiscalYear") - 1, F.lit(7), F.lit(1))
    tenure = F.datediff(year_end, F.col("start")) / F.lit(365.25)
    hired = F.col("start").between(year_start, year_end)
    return (present.groupBy("AgencyID", "FiscalYear")
            .agg(F.count(F.lit(1)).alias("employees"),
                 F.count("start").alias("with_start_date"),
                 F.avg(F.when(tenure >= 0, tenure)).alias("avg_tenure_years"),
                 F.count(F.when(tenure < 0, 1)).alias("start_after_year_end"),
                 F.count(F.when(hired, 1)).alias("new_hires")))


EMPLOYEE_TENURE_BY_AGENCY_YEAR_SQL = f"""
WITH p AS (
  SELECT DISTINCT AgencyID, FiscalYear, {CLEAN_ID_SQL.format(c='EmployeeID')} AS e
  FROM pay_records
  WHERE AgencyID IS NOT NULL AND FiscalYear IS NOT NULL
    AND {CLEAN_ID_SQL.format(c='EmployeeID')} IS NOT NULL
), s AS (
  SELECT {CLEAN_ID_SQL.format(c='EmployeeID')} AS e, MIN({START_DATE_SQL.format(c='AgencyStartDate')}) AS start
  FROM pay_records WHERE {CLEAN_ID_SQL.format(c='EmployeeID')} IS NOT NULL GROUP BY 1
)
SELECT AgencyID, FiscalYear, COUNT(*) AS employees, COUNT(start) AS with_start_date,
       AVG(date_diff('day', start, make_date(FiscalYear, 6, 30)) / 365.25)
         FILTER (WHERE start <= make_date(FiscalYear, 6, 30)) AS avg_tenure_years,
       COUNT(*) FILTER (WHERE start > make_date(FiscalYear, 6, 30)) AS start_after_year_end,
       COUNT(*) FILTER (WHERE start BETWEEN make_date(FiscalYear - 1, 7, 1)
                                        AND make_date(FiscalYear, 6, 30)) AS new_hires
FROM p LEFT JOIN s ON p.e = s.e GROUP BY AgencyID, FiscalYear
"""
