"""Physical plans: shuffles, scan pruning, pushed filters, no Python evaluation."""

import re

import pytest

from paystar import tasks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_aggregate_has_one_shuffle_and_a_pruned_pushed_scan(spark, sf, capsys):
    text = plan_text(tasks.payroll_aggregate(spark, sf), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "EmployeeID" not in schema and "LastName" not in schema and "AgencyID" in schema
    assert "IsNotNull(AgencyID)" in text and "IsNotNull(TitleCode)" in text
    assert "HashAggregate" in text and "SortAggregate" not in text


@pytest.mark.parametrize("name", ["fact_payroll", "dim_employee", "fact_enriched",
                                  "parse_payroll_files", "top_overtime_earners",
                                  "salary_percentiles_by_title", "latest_pay_records",
                                  "payroll_validation_report", "agency_transfers"])
def test_no_python_evaluation(spark, sf, capsys, name):
    text = plan_text(getattr(tasks, name)(spark, sf), capsys)
    assert not any(node in text for node in PYTHON_NODES)


def test_csv_lines_are_tokenized_once(spark, sf, capsys):
    text = plan_text(tasks.parse_payroll_files(spark, sf), capsys)
    # once for data lines, once for header lines
    assert text.count("regexp_extract_all") == 2


@pytest.mark.parametrize("name,scans", [("csv_file_validation_report", 2), ("restatement_impact_by_agency_year", 1),
                                        ("spend_ledger_by_landing_year", 1), ("employee_career_spells", 1)])
def test_reports_read_their_table_no_more_than_needed(spark, sf, capsys, name, scans):
    text = plan_text(getattr(tasks, name)(spark, sf), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) <= scans


def test_audit_sample_shuffles_positions_only(spark, sf, capsys):
    text = plan_text(tasks.sample_pay_records_for_audit(spark, sf), capsys)
    assert "BroadcastHashJoin" in text and "ReadSchema: struct<SourceFile:string,SourceLine:bigint>" in text


def test_master_lookups_are_broadcast(spark, sf, capsys):
    text = plan_text(tasks.fact_enriched(spark, sf), capsys)
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", text, re.M)) >= 2


def test_top_earners_rank_within_salted_buckets_first(spark, sf, capsys):
    text = plan_text(tasks.top_overtime_earners(spark, sf), capsys)
    assert re.search(r"hashpartitioning\(AgencyID#\d+L, FiscalYear#\d+, bucket#\d+L", text)
    assert len(re.findall(r"^\(\d+\) Window$", text, re.M)) == 2


@pytest.mark.parametrize("name", ["agency_transfers", "spend_change_by_agency_year",
                                  "employee_tenure_by_agency_year"])
def test_payroll_is_scanned_once(spark, sf, capsys, name):
    text = plan_text(getattr(tasks, name)(spark, sf), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
