"""Employee names through time, against plain versions over small made-up extracts."""

import datetime as dt
import random
import uuid

import pytest

from paystar.operators.names_in_time import employee_names_at_pay_period
from paystar.plans import dimensions
from paystar.plans.employee_history import merge_employee_extracts
from rows import agency_rows, employee_rows, pay_rows, title_rows

START = dt.datetime(2021, 1, 1)


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def extracts(rng, count=12):
    """Extracts of a few employees whose names change, return, tie and go missing."""
    names = [("LEE", "ANN"), ("LEE", None), (None, "ANN"), ("KIM", "ANN"), (None, None)]
    return [[(f" 00{rng.randint(1, 4)}\t", *rng.choice(names), START + dt.timedelta(days=day))
             for _ in range(rng.randint(1, 6))] + [(None, "NO", "ID", START), ("  ", "NO", "ID", START)]
            for day in range(count)]


def order(names):
    return tuple((name is None, name or "") for name in names)


def names_seen(rows):
    seen = {}
    for i, last, first, at in rows:
        if i and i.strip():
            held = seen.setdefault(i.strip(), {})
            held[at] = min(held.get(at, (last, first)), (last, first), key=order)
    return seen


def plain_history(rows):
    result = set()
    for i, held in names_seen(rows).items():
        versions = []
        for at in sorted(held):
            if not versions or versions[-1][0] != held[at]:
                versions.append((held[at], at))
        for k, (names, at) in enumerate(versions):
            end = versions[k + 1][1] if k + 1 < len(versions) else None
            result.add((i, *names, at, end, end is None))
    return result


@pytest.mark.parametrize("seed", [1, 2])
def test_extracts_in_any_order_give_one_history(spark, root, seed):
    rng = random.Random(seed)
    parts = extracts(rng)
    wanted = plain_history([row for part in parts for row in part])
    arrivals = [*parts, parts[3], parts[0]]
    rng.shuffle(arrivals)
    for k in range(0, len(arrivals), 4):
        rows = [row for part in arrivals[k:k + 4] for row in part]
        history = merge_employee_extracts(spark, employee_rows(spark, rows), root)
    found = history.collect()
    assert len(found) == len(wanted) and set(map(tuple, found)) == wanted


def test_names_at_pay_period_equal_a_plain_search(spark):
    rng = random.Random(5)
    known = [row for part in extracts(rng, 20) for row in part]
    known += [("009", "AT", "MIDNIGHT", START + dt.timedelta(days=3))]
    periods = [None, "2021-13-01", "x"] + [str((START + dt.timedelta(days=d)).date()) for d in range(-2, 25)]
    rows = [dict(EmployeeID="001" if n % 3 else rng.choice(["002 ", "003", "005", "009", None]),
                 PayPeriod=rng.choice(periods)) for n in range(300)]
    rows += [dict(EmployeeID="009", PayPeriod=p) for p in ("2021-01-03", "2021-01-04")] + [dict(rows[0], SourceLine=2)]
    seen, wanted = names_seen(known), []
    for n, row in enumerate(rows):
        i, end, names = (row["EmployeeID"] or "").strip() or None, None, (None, None, None)
        try:
            end = dt.date.fromisoformat(row["PayPeriod"] or "")
            until = dt.datetime.combine(end, dt.time()) + dt.timedelta(days=1)
            at = max(at for at in seen.get(i, {}) if at < until)
            names = (*seen[i][at], at)
        except ValueError:  # no such date, or no extract that early
            pass
        wanted.append((row.get("SourceLine", n + 2), i, end, *names))
    found = employee_names_at_pay_period(pay_rows(spark, rows), employee_rows(spark, known))
    assert sorted((tuple(r)[1:] for r in found.collect()), key=str) == sorted(wanted, key=str)


def test_every_fact_key_finds_one_dimension_row(spark, root):
    pay = pay_rows(spark, [dict(EmployeeID=" 001", AgencyID=1, TitleCode=7, AgencyName=None),
                           dict(EmployeeID="002", AgencyID=1, TitleCode=None, AgencyName="B", LastName=None),
                           dict(EmployeeID=None, AgencyID=2, TitleCode=8)])
    written = dimensions.conform_star_dimensions(
        spark, pay, employee_rows(spark, [("001", "OLD", "A", START), ("001", "NEW", None, START + dt.timedelta(1))]),
        agency_rows(spark, [(2, "Z"), (2, "Y"), (3, None)]), title_rows(spark, []), root)
    members = {tuple(r) for r in dimensions.dimension_members(written).collect()}
    assert members == {
        ("DimEmployee", "001", "master", "NEW", None), ("DimEmployee", "002", "payroll", None, "JAN"),
        ("DimAgency", "1", "payroll", "B", None), ("DimAgency", "2", "master", "Y", None),
        ("DimAgency", "3", "master", None, None), ("DimTitle", "7", "payroll", "CLERK", None),
        ("DimTitle", "8", "payroll", "CLERK", None)}
    fact = pay.where("EmployeeID = '002'")
    dimensions.check_keys(fact, written)
    agencies = written["DimAgency"]
    for broken, rows in ((agencies.where("AgencyID != 1"), 0), (agencies.union(agencies), 2)):
        with pytest.raises(ValueError, match=rf"DimAgency 1 \({rows} rows\)"):
            dimensions.check_keys(fact, {**written, "DimAgency": broken})
