"""The maintained aggregate and published releases, with late files, repeats and stops."""

import datetime as dt
import random

import pytest
from paystar.operators.star import payroll_aggregate
from paystar.plans import releases
from paystar.plans.etl import PayrollInputs
from paystar.plans.releases import ReportingLayer
from rows import T0, agency_rows, employee_rows, pay_rows, title_rows


def landed_files(spark, seed=3, files=7):
    """Files of made-up pay records that restate each other, repeat rows and lack keys."""
    rng, rows = random.Random(seed), []
    for f in range(files):
        for line in range(rng.randint(4, 12)):
            row = dict(SourceFile=f"f{f}.csv", SourceLine=line + 2, LandedAt=T0 + dt.timedelta(days=f),
                       FiscalYear=rng.choice([None, 2018, 2019, 2020]), EmployeeID=rng.choice(["1", "2 ", None]),
                       AgencyID=rng.choice([1, 2, None]), TitleCode=rng.choice([7, 8, None]),
                       RegularGrossPaid=rng.choice([None, rng.randint(-99, 999)]), BaseSalary=None)
            rows += [row] * rng.choice([1, 1, 2])
    return pay_rows(spark, rows)


def held(df):
    return {(r.AgencyID, r.TitleCode, r["rows"], r.RegularGrossPaid, r.BaseSalary, r.TotalOtherPay) for r in df.collect()}


def test_readers_see_whole_releases_only(spark, tmp_path, monkeypatch):
    layer = ReportingLayer(spark, str(tmp_path))
    with pytest.raises(LookupError):
        layer.read()

    def inputs(rows):
        return PayrollInputs(pay_rows(spark, [{}] * rows), employee_rows(spark, []), agency_rows(spark, []),
                             title_rows(spark, []))
    assert layer.publish(inputs(1)) == 1
    build = releases.build_star_schema

    def stopped(*args):
        build(*args)
        raise RuntimeError("stopped before publishing")
    monkeypatch.setattr(releases, "build_star_schema", stopped)
    with pytest.raises(RuntimeError):
        layer.publish(inputs(3))
    assert layer.current() == 1 and layer.read()["FactPayroll_Table"].count() == 1
    monkeypatch.undo()
    assert layer.publish(inputs(2)) == 2
    assert [layer.read(r)["FactPayroll_Table"].count() for r in (None, 1, 2)] == [2, 1, 2]
    assert layer.publish(inputs(5), 2) == 2 and layer.read()["FactPayroll_Table"].count() == 2
    current = {(r.release, r.table_name): (r.row_count, r.is_current) for r in layer.contents().collect()}
    assert len(current) == 10 and current[1, "PayrollAggregate"] == (1, False) and current[2, "DimAgency"] == (0, True)
