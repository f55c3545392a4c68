"""Overtime ranks where nearly all employees of an agency share one amount."""

from paystar.operators.reports import top_overtime_earners
from rows import pay_rows


def test_shared_amounts_rank_as_one_and_all_stay(spark):
    paid = {f"{i:09d}": 0 for i in range(300)} | {"900000001": 50, "900000002": 50, "900000003": 7, "900000004": -1}
    pay = pay_rows(spark, [dict(EmployeeID=e, TotalOTPaid=x) for e, x in paid.items()])
    for k in (1, 3, 4, 500):
        ranks = {e: 1 + sum(y > x for y in paid.values()) for e, x in paid.items()}
        expected = {(e, r) for e, r in ranks.items() if r <= k}
        found = [(r.EmployeeID, r.rank) for r in top_overtime_earners(pay, k).collect()]
        assert len(found) == len(expected) and set(found) == expected
