"""How much jobs keep in memory and send around: whole rows are exchanged once and sorted only after that."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from paystar import tasks
from paystar.plans import etl
from paystar.sources import tables


def steps(df, capsys) -> list[str]:
    """The operators of a plan, from the scans up."""
    df.explain(mode="formatted")
    return re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.M)


def test_careers_are_sorted_once(spark, sf, capsys):
    assert steps(tasks.employee_career_spells(spark, sf), capsys).count("Sort") == 1


def test_yearly_sums_are_doubled_only_after_they_are_exchanged(spark, sf, capsys):
    plan = steps(tasks.spend_change_drivers_by_agency_year(spark, sf), capsys)
    assert plan[:plan.index("Generate")].count("Exchange") == 2


def test_latest_records_read_payroll_once_and_sort_after_the_exchange(spark, sf, capsys):
    plan = steps(tasks.latest_pay_records(spark, sf), capsys)
    assert plan.count("Scan") == 1 and plan.index("Exchange") < plan.index("Sort")


def test_checked_rows_are_written_without_sorting_them(spark, sf, tmp_path, monkeypatch):
    # a write partitioned by a column sorts each task's rows by it
    monkeypatch.setattr(DataFrameWriter, "partitionBy", None)
    pay = tables.pay_records(spark, sf)
    valid, rejected = etl.quarantine_invalid_rows(spark, pay, str(tmp_path))
    assert rejected.count() > 0 and valid.count() + rejected.count() == pay.count()
    assert valid.columns == pay.columns and rejected.columns == [*pay.columns, "reasons"]
