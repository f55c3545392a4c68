"""CSV parsing, CSV round trips, warehouse loads, incremental jobs and streams
on small inputs built here. Names and numbers are made up for the tests."""

import datetime as dt
import os
import tempfile
import uuid
from decimal import Decimal

import pytest

from paystar.operators import star
from paystar.plans import etl
from paystar.schemas import FACT_SCHEMA
from paystar.sinks.warehouse import ensure_database, load_table
from paystar.streaming import landed
from rows import line_rows, pay_rows

STD = ("FiscalYear,PayrollNumber,AgencyID,AgencyName,EmployeeID,LastName,FirstName,"
       "AgencyStartDate,WorkLocationBorough,TitleCode,TitleDescription,LeaveStatusasofJune30,"
       "BaseSalary,PayBasis,RegularHours,RegularGrossPaid,OTHours,TotalOTPaid,TotalOtherPay")
REORDERED = ("AgencyName,AgencyID,FiscalYear,PayrollNumber,EmployeeID,FirstName,LastName,"
             "AgencyStartDate,WorkLocationBorough,TitleDescription,TitleCode,"
             "LeaveStatusasofJune30,PayBasis,BaseSalary,RegularHours,RegularGrossPaid,OTHours,"
             "TotalOTPaid,TotalOtherPay,PayPeriod")


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="paystar-test-")


def sample_lines(spark):
    # made-up payroll lines; the malformed ones are corrupted on purpose
    good = ('2023,1,3001,"DEPT, OF ""X""",000001,O\'NEIL,ANA,1/2/2010, QUEENS ,10001,'
            'CLERK,ACTIVE,100.50,per Annum,1820.00,NA,0.00,,5.00')
    return line_rows(spark, {
        "f1.csv": [STD, good, good + "\r", "", '2023,1,3001,"UNCLOSED,000001',
                   '2023,1,3001,"X"Y,000001,A,B,1/2/2010,Q,1,C,D,1,p,1,1,1,1,1',
                   "#### junk ####", good.replace("100.50", "12x")],
        "f2.csv": [REORDERED,
                   'DEPT Y,3002,2024,2, 000002,BEA,CRUZ,,BRONX,CLERK II,10002,,per Hour,'
                   '20.00,100,2000,1.5,45.00,0,2023-09-30'],
        "f3.csv": ["FiscalYear,AgencyID,AgencyID,Bogus", "2023,1,1,x"],
    })


def test_staging_modes(spark, work):
    db = "t" + uuid.uuid4().hex[:8]
    ensure_database(spark, db, f"{work}/{db}")
    fact = star.fact_payroll(pay_rows(spark, [dict(), dict(EmployeeID="2")]))
    name = f"`{db}`.`fact`"
    assert load_table(fact, name, "append") == 2
    load_table(fact.select(*reversed(fact.columns)), name, "append")
    assert spark.table(name).count() == 4 and spark.table(name).columns == fact.columns
    load_table(fact, name, "replace")
    assert spark.table(name).count() == 2
    with pytest.raises(ValueError):
        load_table(fact, f"`{db}`.`missing`", "position")
    assert FACT_SCHEMA.fieldNames() == fact.columns


def test_failed_load_is_reported_and_blocks_promotion(spark, work):
    ns = "t" + uuid.uuid4().hex[:8]
    pay = pay_rows(spark, [dict()])
    inputs = etl.PayrollInputs(pay, *(spark.createDataFrame([], s) for s in (
        "EmployeeID string, LastName string, FirstName string, ExtractedAt timestamp",
        "AgencyID bigint, AgencyName string", "TitleCode bigint, TitleDescription string")))
    etl.build_star_schema(spark, inputs, f"{work}/star")
    star_tables = etl.read_star(spark, f"{work}/star")
    targets = etl.staging_targets(ns)
    spark.sql(f"CREATE DATABASE `{ns}_stg_position` LOCATION '{work}/pos'")
    spark.sql(f"CREATE TABLE `{ns}_stg_position`.`DimAgency` (x INT) USING parquet")
    report = etl.load_star_staging(spark, star_tables, targets, f"{work}/wh",
                                        continue_on_error=True)
    failed = {(r.target, r.table_name) for r in report.where("status = 'FAILED'").collect()}
    assert failed == {("position", "DimAgency")} and report.count() == 15
    with pytest.raises(RuntimeError, match="position is not promoted.*DimAgency"):
        etl.promote_to_edw(spark, targets[2], ns + "_edw", f"{work}/edw", report)
    assert etl.promote_to_edw(spark, targets[0], ns + "_edw", f"{work}/edw",
                                   report).count() == 1
    with pytest.raises(Exception):
        etl.load_star_staging(spark, star_tables, targets, f"{work}/wh")


def test_stream_restart_neither_loses_nor_repeats(spark, work):
    pay = pay_rows(spark, [dict(SourceFile=f, SourceLine=i, AgencyID=1, FiscalYear=2020,
                                RegularGrossPaid=i)
                           for f in ("a", "b", "c", "d") for i in (2, 3)]
                   + [dict(SourceFile="a", SourceLine=2, AgencyID=1, FiscalYear=2020,
                           RegularGrossPaid=2)])
    landing = f"{work}/landing"
    for wave in (("a", "b"), ("c", "d")):
        pay.where(pay.SourceFile.isin(*wave)).write.mode("append").parquet(landing)
        landed.ingest_landed_files(spark, landing, f"{work}/raw", f"{work}/ck1", 1)
        landed.dedup_landed_rows(spark, landing, f"{work}/dedup", f"{work}/ck2", 1)
        landed.running_spend_by_agency_year(spark, landing, f"{work}/spend", f"{work}/ck3")
        landed.landing_volume_by_day(spark, landing, f"{work}/vol", f"{work}/ck4")
    assert spark.read.parquet(f"{work}/raw").count() == 9
    assert spark.read.parquet(f"{work}/dedup").count() == 8
    spend = landed.read_result(spark, f"{work}/spend").collect()
    # regular pay 2 + 3 per file, plus the repeated row's 2, plus 100 other pay per row
    assert [(r.rows, r.spend) for r in spend] == [(9, Decimal("922.00"))]
    vol = landed.read_result(spark, f"{work}/vol").collect()
    assert [(r.rows, r.files) for r in vol] == [(9, 4)]


def test_etl_rerun_leaves_every_table_unchanged(spark, work):
    from paystar import tasks
    ns = "t" + uuid.uuid4().hex[:8]
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = sorted(tuple(r) for r in tasks.run_payroll_etl(spark, sf, work, ns).collect())
    second = sorted(tuple(r) for r in tasks.run_payroll_etl(spark, sf, work, ns).collect())
    assert first == second and len(first) == 29
    assert {r[2] for r in first if r[0] == "staging" and r[1].endswith("DimTitle")} == \
        {r[2] for r in first if r[0] == "raw" and r[1] == "job_titles"}


def test_one_fiscal_year_is_read_alone(spark, work, capsys):
    pay = pay_rows(spark, [dict(FiscalYear=2020), dict(FiscalYear=2021, EmployeeID=" 7"),
                           dict(FiscalYear=2021), dict(FiscalYear=None)])
    counts = {r.FiscalYear: r.rows for r in
              etl.partition_fact_by_year(spark, pay, f"{work}/fact").collect()}
    assert counts == {2020: 1, 2021: 2, None: 1}
    year = etl.read_fact_year(spark, f"{work}/fact", 2021)
    assert sorted(r.EmployeeID for r in year.collect()) == ["000000001", "7"]
    assert year.columns == FACT_SCHEMA.fieldNames()
    year.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(FiscalYear" in capsys.readouterr().out
    assert etl.read_fact_year(spark, f"{work}/fact", None).count() == 1



def test_continuous_stream_picks_up_new_files(spark, work):
    landing = f"{work}/landing"
    first = pay_rows(spark, [dict(SourceFile="a", SourceLine=i) for i in (2, 3)])
    first.write.parquet(landing)
    query = landed.ingest_landed_files(spark, landing, f"{work}/raw", f"{work}/ck",
                                       continuous=True, interval="1 second")
    try:
        query.processAllAvailable()
        pay_rows(spark, [dict(SourceFile="b", SourceLine=2)]).write.mode("append").parquet(landing)
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(f"{work}/raw").count() == 3
