"""The command-line runner lists jobs and runs one into a Parquet folder."""

from __future__ import annotations

from starledger.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(available_jobs())
    assert all(len(line.split(None, 1)) == 2 for line in listed)


def test_runs_a_job_into_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "report")
    assert main(["region_profit_report", sf0001, "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and any(r["Region"] == "GRAND TOTAL" for r in rows)
