"""Approximate and sampled results, checked against exact values from DuckDB."""

import math

from helpers import duck
from paystar import tasks


def test_approx_distinct_employees_within_five_percent(spark, sf):
    got = {r.AgencyID: r.employees_approx
           for r in tasks.approx_distinct_employees_by_agency(spark, sf).collect()}
    exact = dict(duck(sf).execute("""
        SELECT AgencyID, COUNT(DISTINCT NULLIF(regexp_replace(EmployeeID,
               '^[\\s\\x{a0}]+|[\\s\\x{a0}]+$', '', 'g'), ''))
        FROM pay_records WHERE AgencyID IS NOT NULL
          AND NULLIF(regexp_replace(EmployeeID, '^[\\s\\x{a0}]+|[\\s\\x{a0}]+$', '', 'g'), '')
              IS NOT NULL
        GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for agency, n in exact.items():
        assert abs(got[agency] - n) <= max(0.05 * n, 1.0 if n < 100 else 0.0), (agency, n)


def test_approx_quantiles_within_rank_band(spark, sf):
    got = {r.TitleCode: r for r in tasks.approx_pay_quantiles_by_title(spark, sf).collect()}
    values = {}
    for code, salary in duck(sf).execute("""
            SELECT TitleCode, CAST(BaseSalary AS DOUBLE) FROM pay_records
            WHERE PayBasis = 'per Annum' AND TitleCode IS NOT NULL AND BaseSalary IS NOT NULL
            """).fetchall():
        values.setdefault(code, []).append(salary)
    assert set(got) == set(values)

    def nearest(sorted_vals, q):
        q = min(max(q, 0.0), 1.0)
        k = max(1, math.ceil(q * len(sorted_vals) - 1e-9))
        return sorted_vals[k - 1]
    for code, vals in values.items():
        vals.sort()
        row = got[code]
        assert row.rows == len(vals)
        for p, est in ((0.5, row.p50), (0.9, row.p90)):
            assert nearest(vals, p - 0.01) <= est <= nearest(vals, p + 0.01), (code, p)


def test_sample_size_and_reproducibility(spark, sf):
    n = duck(sf).execute("SELECT COUNT(*) FROM pay_records").fetchone()[0]
    first = tasks.sample_pay_records_for_audit(spark, sf)
    size = first.count()
    assert abs(size - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    again = tasks.sample_pay_records_for_audit(spark, sf)
    assert sorted(map(repr, first.collect())) == sorted(map(repr, again.collect()))


def test_anomaly_flags_score_every_row(spark, sf):
    df = tasks.overtime_anomaly_flags(spark, sf)
    n = duck(sf).execute("SELECT COUNT(*) FROM pay_records").fetchone()[0]
    assert df.count() == n
    flagged = df.where("flagged").collect()
    assert all(r.score >= 3.0 and r.peer_rows >= 5 for r in flagged)
