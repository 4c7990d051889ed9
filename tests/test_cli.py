"""The command-line runner lists reports and writes a report's result."""

import os
import tempfile

import pytest

from rankwise.__main__ import main, reports


def test_lists_every_report_with_a_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.strip().split("\n")
    assert len(lines) == len(reports()) >= 70
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_runs_a_report_into_a_folder(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "stats")
    main(["run", "department_stats", small_dir, out])
    written = spark.read.parquet(out)
    assert written.count() > 0 and "average_salary" in written.columns


def test_rejects_unknown_reports(small_dir):
    with pytest.raises(SystemExit):
        main(["run", "no_such_report", small_dir, "/unused"])
