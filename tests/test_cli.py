"""The command-line runner."""

from __future__ import annotations

from lodestream.__main__ import JOBS, main


def test_list(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "high_earners" in out and len(out.splitlines()) == len(JOBS)


def test_run_job_to_files(spark, sf, tmp):
    assert main(["dept_headcount", "--tables", sf, "--out", f"{tmp}/out"]) == 0
    assert spark.read.parquet(f"{tmp}/out").count() > 0
