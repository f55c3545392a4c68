"""Headcounts from stored sketches, and the fact stored by employee."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from paystar.functions.columns import clean_id
from paystar.operators.star import fact_payroll
from paystar.plans import fact_by_employee, headcount
from paystar.schemas import FACT_COLUMNS
from paystar.sinks.warehouse import ensure_database
from paystar.sources import tables
from rows import employee_rows, pay_rows

ALLOWED = 0.05


def exact_headcounts(pay):
    rows = pay.select("AgencyID", "FiscalYear", clean_id("EmployeeID").alias("id")).dropna().distinct()
    rows = rows.union(rows.select(F.lit(None), "FiscalYear", "id")).toDF("AgencyID", "FiscalYear", "id").distinct()
    years = rows.select("AgencyID", "FiscalYear").distinct()
    spans = years.alias("a").join(years.alias("b"), F.expr("a.AgencyID <=> b.AgencyID AND a.FiscalYear <= b.FiscalYear"))
    spans = spans.selectExpr("a.AgencyID agency", "a.FiscalYear first", "b.FiscalYear last")
    return {(r.agency, r.first, r.last): r.people for r in spans.join(rows, F.expr(
        "agency <=> AgencyID AND FiscalYear BETWEEN first AND last")).groupBy("agency", "first", "last").agg(
        F.countDistinct("id").alias("people")).collect()}


def test_every_span_is_within_the_stated_error(spark, data_root, tmp_path):
    pay = tables.pay_records(spark, f"{data_root}/sf0.1")
    halves = [pay.where("SourceLine % 2 = 0"), pay.where("SourceLine % 2 = 1"), pay.where("SourceLine < 50")]
    for rows in halves:  # the last holds nothing new
        stored = headcount.update_headcounts(spark, rows, str(tmp_path))
    found = {tuple(r)[:3]: r.employees_approx for r in headcount.headcount_over_any_years(stored).collect()}
    exact = exact_headcounts(pay)
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - people) <= ALLOWED * people for key, people in exact.items())


@pytest.fixture()
def database(spark, tmp_path):
    name = f"test_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, name, str(tmp_path / name))
    return name


def test_joins_by_employee_shuffle_nothing(spark, database):
    fact = fact_payroll(pay_rows(spark, [dict(EmployeeID=f"{i % 7} ", RegularGrossPaid=i) for i in range(50)]
                                 + [dict(EmployeeID=None)] * 3))
    names = employee_rows(spark, [("1", "LEE", "ANN", dt.datetime(2020, 1, 1)), ("99", "NOT", "PAID", None)])
    stored, employees = fact_by_employee.store_fact_by_employee(spark, fact, names, database, buckets=4)
    assert stored.columns == FACT_COLUMNS and stored.count() == 50
    assert spark.table(f"{database}.fact_without_employee").count() == 3
    paid = fact_by_employee.pay_by_employee(stored, employees.hint("merge"))
    assert {(r.EmployeeID, r.LastName, r.pay_records) for r in paid.collect()} == {
        ("0", None, 8), ("1", "LEE", 7), *[(str(i), None, 7) for i in range(2, 7)]}
    plan = paid._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_buckets_grow_with_the_rows():
    assert [fact_by_employee.buckets_for(n, 10) for n in (0, 1, 10, 11, 20, 21, 41, 1000)] == [1, 1, 1, 2, 2, 4, 8, 128]
