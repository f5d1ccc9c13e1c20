"""The command-line runner writes or prints a job's result."""

from __future__ import annotations

from vitrine.__main__ import main
from vitrine.jobs import JOBS


def test_every_job_is_runnable_by_name():
    assert "monthly_sales_by_channel" in JOBS and "stream_fact_append" in JOBS
    assert all(callable(f) for f in JOBS.values())


def test_writes_result(spark, small_dir, scratch):
    out = f"{scratch}/out"
    assert main(["monthly_trend", small_dir, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["month", "sales", "units", "avg_price", "prior_year_sales", "growth"]
    assert written.count() == JOBS["monthly_trend"](spark, small_dir).count()
    assert main(["overview_kpis", small_dir, "--out", f"{scratch}/csv", "--format", "csv"]) == 0
    assert spark.read.option("header", "true").csv(f"{scratch}/csv").count() == 1


def test_prints_result(spark, small_dir, capsys):
    assert main(["date_bounds", small_dir, "--show", "5"]) == 0
    assert "min_date" in capsys.readouterr().out
