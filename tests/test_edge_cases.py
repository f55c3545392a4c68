"""Semantics on small hand-built inputs with odd rows, checked against
brute-force Python versions of the same rules."""

import datetime as dt
import itertools
import math
from decimal import Decimal

from pyspark.sql import functions as F

from paystar.functions.columns import clean_id, start_date
from paystar.operators import  reports, star
from rows import T0, agency_rows, employee_rows, pay_rows


def test_clean_id_strips_unicode_white_space_and_keeps_zeros(spark):
    df = spark.createDataFrame(
        [(" 000123",), ("\t000123",), ("000123 ",), ("  ",), ("",), (None,), ("0 1",)],
        "EmployeeID string")
    got = [r[0] for r in df.select(clean_id("EmployeeID")).collect()]
    assert got == ["000123", "000123", "000123", None, None, None, "0 1"]


def test_start_date_accepts_padded_and_unpadded_only(spark):
    texts = ["8/2/2010", "08/02/2010", "13/45/2010", "NA", "", None, "2/29/2019",
             "2/29/2020", "8/2/10", " 8/2/2010", "12/31/1999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(start_date("t")).collect()]
    assert got == [dt.date(2010, 8, 2), dt.date(2010, 8, 2), None, None, None, None, None,
                   dt.date(2020, 2, 29), None, None, dt.date(1999, 12, 31)]


def test_aggregate_drops_null_keys_and_sums_all_null_to_zero(spark):
    pay = pay_rows(spark, [
        dict(AgencyID=1, TitleCode=7, BaseSalary=10, TotalOTPaid=None),
        dict(AgencyID=1, TitleCode=7, BaseSalary=5, TotalOTPaid=None),
        dict(AgencyID=None, TitleCode=7, BaseSalary=99),
        dict(AgencyID=1, TitleCode=None, BaseSalary=99),
    ])
    rows = star.payroll_aggregate(star.fact_payroll(pay)).collect()
    assert len(rows) == 1
    assert rows[0].BaseSalary == Decimal("15.00") and rows[0].TotalOTPaid == Decimal("0.00")


def test_first_borough_follows_source_order_under_any_partitioning(spark):
    later = T0 + dt.timedelta(days=30)
    pay = pay_rows(spark, [
        dict(EmployeeID="9", WorkLocationBorough=None, LandedAt=T0, SourceFile="a"),
        dict(EmployeeID="9 ", WorkLocationBorough="bronx ", LandedAt=T0, SourceFile="b"),
        dict(EmployeeID="9", WorkLocationBorough="QUEENS", LandedAt=later, SourceFile="0"),
        dict(EmployeeID="\t9", WorkLocationBorough="BROOKLYN", LandedAt=T0, SourceFile="c"),
    ])
    for parts in (1, 3, 7):
        got = star.employee_first_borough(pay.repartition(parts)).collect()
        assert [(r.EmployeeID, r.WorkLocationBorough) for r in got] == [("9", "bronx ")]


def test_dim_employee_keeps_master_rows_and_takes_true_date_minimum(spark):
    pay = pay_rows(spark, [
        dict(EmployeeID="0042", AgencyStartDate="10/1/2019"),
        dict(EmployeeID=" 0042", AgencyStartDate="9/12/2006"),
        dict(EmployeeID="0042", AgencyStartDate="junk"),
        dict(EmployeeID="0077", AgencyStartDate="1/1/2001"),
    ])
    emp = employee_rows(spark, [("0042", "ROE", "ANN", T0), ("0042", "ROE", "ANN", T0),
                                ("0099", "POE", "AL", T0), (None, "NULL", "NA", T0)])
    dim = {(r.EmployeeID, r.AgencyStartDate) for r in star.dim_employee(emp, pay).collect()}
    assert star.dim_employee(emp, pay).count() == 4
    assert ("0042", dt.date(2006, 9, 12)) in dim and ("0099", None) in dim
    text = {r.EmployeeID: r.AgencyStartDate
            for r in star.dim_employee(emp, pay, text_min=True).collect()}
    assert text["0042"] == "10/1/2019"


def test_top_overtime_earners_matches_brute_force_with_ties(spark):
    amounts = [50, 50, 40, 40, 40, 30, 20, 20, 10, 0, None, 5]
    pay = pay_rows(spark, [dict(EmployeeID=f"E{i}", TotalOTPaid=a)
                           for i, a in enumerate(amounts)])
    got = {(r.EmployeeID, r.rank) for r in
           reports.top_overtime_earners(pay, k=4, salt_buckets=3).collect()}
    totals = {f"E{i}": (a or 0) for i, a in enumerate(amounts)}
    want = set()
    for e, v in totals.items():
        rank = 1 + sum(1 for w in totals.values() if w > v)
        if rank <= 4:
            want.add((e, rank))
    assert got == want


def test_salary_percentiles_match_nearest_rank_across_buckets(spark):
    salaries = [1000, 1500, 2500, 2500, 2600, 9000, 9100, 12000, 12000, 40000, 41000]
    pay = pay_rows(spark, [dict(TitleCode=1, BaseSalary=s) for s in salaries]
                   + [dict(TitleCode=1, BaseSalary=s, PayBasis="per Hour") for s in (1, 2)])
    row = reports.salary_percentiles_by_title(pay, bucket_width=1000).collect()[0]
    ordered = sorted(salaries)

    def nearest(p, num, den):
        return ordered[-(-num * len(ordered) // den) - 1]
    assert row.rows == len(salaries)
    assert row.p50 == Decimal(nearest(0.5, 1, 2)) and row.p90 == Decimal(nearest(0.9, 9, 10))
    assert row.min_salary == Decimal(1000) and row.max_salary == Decimal(41000)


def test_agency_transfers_match_brute_force(spark):
    moves = [("A", 1, 2019), ("A", 2, 2020), ("A", 3, 2020), ("B", 1, 2019), ("B", 1, 2020),
             ("B", 2, 2020), ("C", 5, 2018), ("C", 6, 2020), ("D", 1, 2019), ("D", 2, 2020)]
    pay = pay_rows(spark, [dict(EmployeeID=e, AgencyID=a, FiscalYear=y) for e, a, y in moves])
    got = {(r.from_agency, r.to_agency, r.FiscalYear, r.employees)
           for r in reports.agency_transfers(pay).collect()}
    present = {}
    for e, a, y in moves:
        present.setdefault((e, y), set()).add(a)
    want = {}
    for (e, y), now in present.items():
        before = present.get((e, y - 1), set())
        for a, b in itertools.product(before - now, now - before):
            want.setdefault((a, b, y), set()).add(e)
    assert got == {(a, b, y, len(es)) for (a, b, y), es in want.items()}


def test_spend_share_sums_to_one_and_uses_smallest_master_name(spark):
    pay = pay_rows(spark, [dict(AgencyID=1, RegularGrossPaid=10, TotalOTPaid=None,
                                TotalOtherPay=None),
                           dict(AgencyID=2, RegularGrossPaid=30, TotalOTPaid=None,
                                TotalOtherPay=None),
                           dict(AgencyID=None, RegularGrossPaid=1000)])
    ag = agency_rows(spark, [(1, "ZED"), (1, "ALPHA "), (1, None), (3, "UNUSED")])
    got = {r.AgencyID: r for r in reports.spend_by_agency(pay, ag).collect()}
    assert got[1].AgencyName == "ALPHA " and got[2].AgencyName is None
    assert math.isclose(sum(r.share for r in got.values()), 1.0)
    assert math.isclose(got[1].share, 0.25)


def test_rollup_levels_each_total_the_grand_total(spark):
    pay = pay_rows(spark, [dict(AgencyID=a, TitleCode=t, FiscalYear=y, RegularGrossPaid=a * t)
                           for a in (1, 2) for t in (3, 4) for y in (2019, 2020)])
    rows = reports.pay_rollup_agency_title_year(pay).collect()
    by_level = {}
    for r in rows:
        by_level.setdefault(r.level, Decimal(0))
        by_level[r.level] += r.spend
    assert len(set(by_level.values())) == 1 and sorted(by_level) == [0, 1, 2, 3]
    assert len(rows) == 8 + 4 + 2 + 1


def test_late_rows_land_on_or_after_july_first_of_next_year(spark):
    pay = pay_rows(spark, [dict(FiscalYear=2020, LandedAt=dt.datetime(2021, 6, 30, 23, 59)),
                           dict(FiscalYear=2020, LandedAt=dt.datetime(2021, 7, 1, 0, 0)),
                           dict(FiscalYear=2020, LandedAt=dt.datetime(2023, 1, 1))])
    row = reports.late_arriving_records(pay).collect()[0]
    assert (row.rows, row.late_rows) == (3, 2)


def test_year_from_period_has_no_fiscal_shift(spark):
    pay = pay_rows(spark, [dict(PayPeriod="2023-08-22", FiscalYear=2024),
                           dict(PayPeriod="2023-02-30"), dict(PayPeriod=None)])
    got = sorted((r.PayPeriod or "", r.PeriodYear) for r in
                 reports.year_from_period(pay).collect())
    assert got == [("", None), ("2023-02-30", None), ("2023-08-22", 2023)]


def test_multi_agency_lists_sorted_distinct_ids(spark):
    pay = pay_rows(spark, [dict(EmployeeID="1", AgencyID=a) for a in (5, 3, 5, 4)]
                   + [dict(EmployeeID="2", AgencyID=5)])
    got = [(r.EmployeeID, r.agency_count, list(r.agency_ids))
           for r in reports.multi_agency_employees(pay).collect()]
    assert got == [("1", 3, [3, 4, 5])]


def test_fact_keeps_every_row_and_measure_total(spark):
    pay = pay_rows(spark, [dict(), dict(), dict(EmployeeID=None, AgencyID=None)])
    fact = star.fact_payroll(pay)
    assert fact.count() == 3
    assert fact.agg(F.sum("RegularGrossPaid")).first()[0] == \
        pay.agg(F.sum("RegularGrossPaid")).first()[0]
