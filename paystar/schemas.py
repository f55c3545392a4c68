"""Declared schemas and column lists of the payroll warehouse."""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)

MONEY = DecimalType(18, 2)

# Landed payroll rows: the 20 payroll columns of the CSV files, then where
# each row came from (file, line) and when its file landed.
PAYROLL_FIELDS = [
    ("FiscalYear", IntegerType()),
    ("PayrollNumber", IntegerType()),
    ("AgencyID", LongType()),
    ("AgencyName", StringType()),
    ("EmployeeID", StringType()),
    ("LastName", StringType()),
    ("FirstName", StringType()),
    ("AgencyStartDate", StringType()),
    ("WorkLocationBorough", StringType()),
    ("TitleCode", LongType()),
    ("TitleDescription", StringType()),
    ("LeaveStatusasofJune30", StringType()),
    ("BaseSalary", MONEY),
    ("PayBasis", StringType()),
    ("RegularHours", MONEY),
    ("RegularGrossPaid", MONEY),
    ("OTHours", MONEY),
    ("TotalOTPaid", MONEY),
    ("TotalOtherPay", MONEY),
    ("PayPeriod", StringType()),
]
LINEAGE_FIELDS = [
    ("SourceFile", StringType()),
    ("SourceLine", LongType()),
    ("LandedAt", TimestampType()),
]

PAYROLL_COLUMNS = [name for name, _ in PAYROLL_FIELDS]
PAY_RECORD_COLUMNS = PAYROLL_COLUMNS + [name for name, _ in LINEAGE_FIELDS]
PAY_RECORDS_SCHEMA = StructType(
    [StructField(n, t) for n, t in PAYROLL_FIELDS + LINEAGE_FIELDS])

# The 19 columns of the standard payroll file; newer files add PayPeriod.
STANDARD_HEADER = PAYROLL_COLUMNS[:19]
KNOWN_HEADER_NAMES = PAYROLL_COLUMNS
REQUIRED_HEADER_NAMES = ["FiscalYear", "AgencyID", "EmployeeID", "TitleCode"]
NUMERIC_PAYROLL_COLUMNS = [n for n, t in PAYROLL_FIELDS
                           if not isinstance(t, StringType)]

MEASURES = ["BaseSalary", "RegularHours", "RegularGrossPaid", "OTHours",
            "TotalOTPaid", "TotalOtherPay"]
# Columns of FactPayroll_Table, in table order.
FACT_COLUMNS = ["EmployeeID", "AgencyID", "TitleCode", "FiscalYear",
                "PayrollNumber"] + MEASURES
# Measures summed into PayrollAggregate, in table order.
AGGREGATE_MEASURES = ["BaseSalary", "RegularGrossPaid", "TotalOTPaid",
                      "OTHours", "TotalOtherPay"]

FACT_SCHEMA = StructType([StructField(n, dict(PAYROLL_FIELDS)[n])
                          for n in FACT_COLUMNS])

EMPLOYEES_SCHEMA = StructType([
    StructField("EmployeeID", StringType()),
    StructField("LastName", StringType()),
    StructField("FirstName", StringType()),
    StructField("ExtractedAt", TimestampType()),
])
AGENCIES_SCHEMA = StructType([
    StructField("AgencyID", LongType()),
    StructField("AgencyName", StringType()),
])
TITLES_SCHEMA = StructType([
    StructField("TitleCode", LongType()),
    StructField("TitleDescription", StringType()),
])
DIM_EMPLOYEE_SCHEMA = StructType([
    StructField("EmployeeID", StringType()),
    StructField("LastName", StringType()),
    StructField("FirstName", StringType()),
    StructField("AgencyStartDate", DateType()),
    StructField("WorkLocationBorough", StringType()),
])
PAY_FILE_LINES_SCHEMA = StructType([
    StructField("SourceFile", StringType()),
    StructField("LineNumber", LongType()),
    StructField("Line", StringType()),
])

# Star table names as published.
FACT_TABLE = "FactPayroll_Table"
DIM_EMPLOYEE_TABLE = "DimEmployee"
DIM_AGENCY_TABLE = "DimAgency"
DIM_TITLE_TABLE = "DimTitle"
AGGREGATE_TABLE = "PayrollAggregate"
STAR_TABLES = [FACT_TABLE, DIM_EMPLOYEE_TABLE, DIM_AGENCY_TABLE,
               DIM_TITLE_TABLE, AGGREGATE_TABLE]
RAW_TABLES = ["pay_records", "employees", "agencies", "job_titles"]
