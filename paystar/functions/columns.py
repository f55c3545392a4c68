"""Column expressions shared by every payroll job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs Python at run time.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Leading or trailing white space in the Unicode sense: spaces, tabs and
# no-break spaces all count (plain trim() only removes ASCII spaces).
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"
# Month/day/four-digit year, zero-padded or not.
START_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
START_DATE_FORMAT = "M/d/yyyy"
PAY_PERIOD_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
PAY_PERIOD_FORMAT = "yyyy-MM-dd"

SUM_TYPE = DecimalType(38, 2)

# The same rules written for DuckDB, used by the SQL cross-checks.
CLEAN_ID_SQL = ("NULLIF(regexp_replace({c}, '^[\\s\\v\\x{{85}}\\p{{Z}}]+|"
                "[\\s\\v\\x{{85}}\\p{{Z}}]+$', '', 'g'), '')")
START_DATE_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
                  "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END")
SPEND_SQL = ("(COALESCE(RegularGrossPaid, 0) + COALESCE(TotalOTPaid, 0) "
             "+ COALESCE(TotalOtherPay, 0))")


def zero() -> Column:
    """Decimal zero, typed so that coalescing a decimal sum keeps its type."""
    return F.lit(Decimal("0.00"))


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_id(c: str | Column = "EmployeeID") -> Column:
    """Employee ID with surrounding white space removed; empty becomes null.

    Leading zeros are kept because the ID stays text.
    """
    stripped = F.regexp_replace(col_of(c), EDGE_WHITESPACE, "")
    return F.when(stripped != "", stripped)


def start_date(c: str | Column = "AgencyStartDate") -> Column:
    """Parse a month/day/year start date; anything else becomes null."""
    text = col_of(c)
    return F.when(text.rlike(START_DATE_SHAPE),
                  F.try_to_date(text, START_DATE_FORMAT))


def period_date(c: str | Column = "PayPeriod") -> Column:
    """Parse a yyyy-MM-dd pay period end date; anything else becomes null."""
    text = col_of(c)
    return F.when(text.rlike(PAY_PERIOD_SHAPE),
                  F.try_to_date(text, PAY_PERIOD_FORMAT))


def clean_borough(c: str | Column = "WorkLocationBorough") -> Column:
    """Borough with surrounding white space removed and upper-cased."""
    stripped = F.upper(F.regexp_replace(col_of(c), EDGE_WHITESPACE, ""))
    return F.when(stripped != "", stripped)


def spend() -> Column:
    """Payroll spend of a row: regular gross + overtime + other pay, nulls as 0."""
    return (F.coalesce("RegularGrossPaid", zero())
            + F.coalesce("TotalOTPaid", zero())
            + F.coalesce("TotalOtherPay", zero()))


def sum_or_zero(c: str | Column, cast_to: DecimalType | None = SUM_TYPE) -> Column:
    """Sum ignoring nulls, 0 when every value is null."""
    total = F.coalesce(F.sum(col_of(c)), zero())
    return total.cast(cast_to) if cast_to is not None else total


def source_order() -> Column:
    """Position of a landed row: landing time, then file path, then line."""
    return F.struct(F.col("LandedAt").alias("o1"), F.col("SourceFile").alias("o2"),
                    F.col("SourceLine").alias("o3"))


def first_in_source_order(value: str | Column, skip_nulls: bool = True) -> Column:
    """Aggregate: the value on the earliest row in source order.

    Written as ``min(struct(order, value))`` so it aggregates partially on
    the map side: a hot key never has its rows gathered in one place.
    With ``skip_nulls`` rows whose value is null do not take part.
    """
    v = col_of(value)
    keyed = F.struct(F.col("LandedAt").alias("o1"), F.col("SourceFile").alias("o2"),
                     F.col("SourceLine").alias("o3"), v.alias("v"))
    if skip_nulls:
        keyed = F.when(v.isNotNull(), keyed)
    return F.min(keyed).getField("v")


def key_text(c: str | Column) -> Column:
    """Key value rendered as text (integers in plain decimal)."""
    return col_of(c).cast("string")
