"""Jobs that start from CSV files. All files, names and amounts are made up for the tests."""

import os
from decimal import Decimal

import pytest

from paystar.operators.profile import column_profile


def write(folder, name, text):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as file:
        file.write(text)


@pytest.fixture()
def storage(tmp_path):
    folder = str(tmp_path / "storage")
    write(folder, "raw_TitleMaster.csv", 'TitleCode,TitleDescription\n1,"COOK,\nHEAD"\n1,"COOK,\nHEAD"\n')
    write(folder, "raw_TitleMaster/b/c.csv", "TitleDescription,TitleCode\n NA ,2\n,3\nNULL,\n")
    write(folder, "old/raw_TitleMaster.csv", "TitleCode,TitleDescription\n9,GONE\n")
    write(folder, "raw_AgencyMaster.csv", "AgencyID,AgencyName\n3001,TESTS\n")
    return folder


def test_profile_counts_each_column_alone(spark):
    table = spark.createDataFrame([(1, "a"), (1, None), (None, "A"), (2, "a ")], "`x.y` int, b string")
    assert {tuple(r) for r in column_profile(table).collect()} == {("x.y", 4, 1, 2), ("b", 4, 1, 3)}
