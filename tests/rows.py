"""Build small payroll tables for tests. All names, IDs and amounts are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paystar.schemas import (AGENCIES_SCHEMA, EMPLOYEES_SCHEMA,
                             PAY_FILE_LINES_SCHEMA, PAY_RECORDS_SCHEMA,
                             TITLES_SCHEMA)

T0 = dt.datetime(2020, 7, 20, 12, 0, 0)

DEFAULTS = dict(
    FiscalYear=2020, PayrollNumber=100, AgencyID=3001, AgencyName="DEPT OF TESTS",
    EmployeeID="000000001", LastName="DOE", FirstName="JAN", AgencyStartDate="1/2/2010",
    WorkLocationBorough="QUEENS", TitleCode=10001, TitleDescription="CLERK",
    LeaveStatusasofJune30="ACTIVE", BaseSalary=Decimal("50000.00"), PayBasis="per Annum",
    RegularHours=Decimal("1820.00"), RegularGrossPaid=Decimal("48000.00"),
    OTHours=Decimal("0.00"), TotalOTPaid=Decimal("0.00"), TotalOtherPay=Decimal("100.00"),
    PayPeriod=None, SourceFile="landing/a.csv", SourceLine=2, LandedAt=T0,
)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def pay_rows(spark, rows: list[dict]):
    """A pay_records DataFrame; each dict overrides the defaults."""
    names = PAY_RECORDS_SCHEMA.fieldNames()
    data = []
    for i, r in enumerate(rows):
        full = dict(DEFAULTS, SourceLine=i + 2)
        full.update(r)
        for m in ("BaseSalary", "RegularHours", "RegularGrossPaid", "OTHours",
                  "TotalOTPaid", "TotalOtherPay"):
            full[m] = money(full[m])
        data.append(tuple(full[n] for n in names))
    return spark.createDataFrame(data, PAY_RECORDS_SCHEMA)


def employee_rows(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, EMPLOYEES_SCHEMA)


def agency_rows(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, AGENCIES_SCHEMA)


def title_rows(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, TITLES_SCHEMA)


def line_rows(spark, files: dict[str, list[str]]):
    """pay_file_lines rows: file name -> its lines, line 1 being the header."""
    data = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(data, PAY_FILE_LINES_SCHEMA)
