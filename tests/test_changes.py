"""Reports over time against plain SQL statements, and state that survives odd starts."""

import pytest

from helpers import assert_same_rows
from paystar import tasks
from paystar.sources import tables

SPEND = "coalesce(RegularGrossPaid,0)+coalesce(TotalOTPaid,0)+coalesce(TotalOtherPay,0)"
PERIODS = f"""
WITH m AS (SELECT AgencyID, date_trunc('month', try_cast(PayPeriod AS DATE))::DATE AS period_month, {SPEND} AS s
           FROM pay_records WHERE regexp_full_match(PayPeriod, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
     g AS (SELECT AgencyID, period_month, year(period_month + INTERVAL 6 MONTH)::INT AS FiscalYear,
                  count(*) AS rows, sum(s) AS spend
           FROM m WHERE AgencyID IS NOT NULL AND period_month IS NOT NULL GROUP BY ALL)
SELECT *, sum(spend) OVER (PARTITION BY AgencyID, FiscalYear ORDER BY period_month) AS spend_to_date FROM g
"""


def test_pay_period_spend(spark, sf):
    assert_same_rows(tasks.pay_period_spend_by_agency(spark, sf), sf, PERIODS)


def test_drivers_add_up_to_the_spend_change(spark, sf):
    drivers = tasks.spend_change_drivers_by_agency_year(spark, sf).collect()
    changes = {(r["AgencyID"], r["FiscalYear"]): r["change"] for r in
               tasks.spend_change_by_agency_year(spark, sf).collect() if r["change"] is not None}
    assert {(r["AgencyID"], r["FiscalYear"]): r["change"] for r in drivers} == changes
    for r in drivers:
        assert r["change"] == (r["joiner_spend"] - r["leaver_spend"] + r["stayer_change"] + r["unidentified_change"])


def test_restatements_compare_first_and_latest_versions(spark, sf):
    pay = tables.pay_records(spark, sf).toPandas()
    pay["id"] = pay["EmployeeID"].str.strip(" \t\n\r ").replace("", None)
    key = ["FiscalYear", "PayrollNumber", "AgencyID", "id", "TitleCode"]
    money = ["RegularGrossPaid", "TotalOTPaid", "TotalOtherPay"]
    wanted = {}
    known = pay.dropna(subset=key).drop_duplicates().sort_values(["LandedAt", "SourceFile", "SourceLine"])
    for k, group in known[known.duplicated(key, keep=False)].groupby(key):
        first, latest = (sum(x or 0 for x in group.iloc[i][money]) for i in (0, -1))
        n, a, b = wanted.get((k[2], k[0]), (0, 0, 0))
        wanted[k[2], k[0]] = n + 1, a + first, b + latest
    found = tasks.restatement_impact_by_agency_year(spark, sf).collect()
    assert {(r[0], r[1]): (r[2], r[3], r[4]) for r in found} == wanted


def test_audit_sample_does_not_depend_on_the_split(spark, sf):
    one = tasks.sample_pay_records_for_audit(spark, sf).collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert sorted(map(str, one)) == sorted(map(str, tasks.sample_pay_records_for_audit(spark, sf).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("path", ["relative/../state", "state"])
def test_rerun_of_the_etl_uses_the_same_databases(path):
    assert tasks._namespace(path) == tasks._namespace(path + "/")
    assert tasks._namespace() != tasks._namespace()
