"""The command-line entry point."""

import os
import tempfile

from paystar.__main__ import available_tasks, main


def test_lists_every_task_with_a_description(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(available_tasks())
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_runs_a_task_and_writes_its_result(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="paystar-cli-"), "result")
    base = os.path.join(data_root, "sf0.001")
    assert main(["payroll_totals", base, "--result", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["AgencyID", "TitleCode"] and written.count() > 0
