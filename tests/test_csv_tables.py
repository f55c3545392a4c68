"""Tables read from CSV files by header name. Names and amounts are made up."""

import os
import tempfile
from paystar.schemas import PAY_RECORDS_SCHEMA, TITLES_SCHEMA
from paystar.sources.csv_tables import read_csv_table


def write(folder: str, name: str, text: str) -> None:
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as file:
        file.write(text)


def test_headers_decide_and_quoted_line_breaks_stay(spark):
    folder = tempfile.mkdtemp(prefix="paystar-test-")
    write(folder, "a b.csv", 'TitleCode,TitleDescription\n10001.0,"CLERK,\nSENIOR"\nNA,NA\n')
    write(folder, "c+d%20.csv", "Extra,TitleDescription,TitleCode\r\nx,COOK,10002\r\n")
    write(folder, "e.csv", "TitleCode\n10003\n")
    found = read_csv_table(spark, folder, TITLES_SCHEMA)
    assert found.schema == TITLES_SCHEMA
    assert sorted(map(tuple, found.collect()), key=str) == [
        (10001, "CLERK,\nSENIOR"), (10002, "COOK"), (10003, None), (None, "NA")]


def test_rows_without_lineage_get_it_from_their_file(spark):
    folder = tempfile.mkdtemp(prefix="paystar-test-")
    write(folder, "pay.csv", 'FiscalYear,EmployeeID,LastName\n2021.0,001,"A\nB"\n2022,002,C\n')
    rows = read_csv_table(spark, folder, PAY_RECORDS_SCHEMA).orderBy("SourceLine").collect()
    assert [(r.FiscalYear, r.EmployeeID, r.SourceLine) for r in rows] == [(2021, "001", 2), (2022, "002", 3)]
    assert all(r.SourceFile.endswith("/pay.csv") and r.LandedAt for r in rows)
