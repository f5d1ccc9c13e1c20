"""Streaming jobs over a data folder: the purchase log is streamed from its Parquet files.

Each job processes everything that has landed (``availableNow``) and
returns its result read back from what it wrote.  Passing the same
``work_dir`` again resumes from the saved progress: files already processed
are skipped and only new ones are read.

A batch holds all files that have landed since the last one.  Set
``max_files_per_trigger`` to cut a backlog into smaller batches; the results
don't depend on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.jobs.common import inputs
from vitrine.streaming import purchases as S
from vitrine.workspace import run_dir


def _source(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/purchases*.parquet"


def _setup(
    spark: SparkSession,
    data_dir: str,
    name: str,
    work_dir: str | None,
    source: str | None,
    max_files_per_trigger: int | None,
):
    i = inputs(spark, data_dir)
    work = work_dir or run_dir(spark, name)
    stream = S.purchase_stream(spark, source or _source(data_dir), max_files_per_trigger=max_files_per_trigger)
    return i, work, stream


def stream_fact_append(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append accepted rows to a fact store, quarantine the rest; returns the fact store."""
    i, work, stream = _setup(spark, data_dir, "stream-facts", work_dir, source, max_files_per_trigger)
    S.run_batches(stream, S.FactAppender(i.articles, i.customers, f"{work}/facts", f"{work}/quarantine"), f"{work}/_checkpoint")
    return S.read_batches(spark, f"{work}/facts")


def stream_monthly_kpis(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Monthly sales, units and buyers per channel, kept current as rows land."""
    i, work, stream = _setup(spark, data_dir, "stream-kpis", work_dir, source, max_files_per_trigger)
    S.run_batches(stream, S.MonthlyKpiPartials(i.articles, i.customers, f"{work}/partials"), f"{work}/_checkpoint")
    return S.monthly_kpis(S.read_batches(spark, f"{work}/partials"))


def stream_daily_sales_late_cutoff(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily on-time sales and units, with rows landing over a week late counted apart."""
    i, work, stream = _setup(spark, data_dir, "stream-daily", work_dir, source, max_files_per_trigger)
    S.run_batches(
        stream, S.DailyLateCutoff(i.articles, i.customers, f"{work}/partials", f"{work}/late"), f"{work}/_checkpoint"
    )
    return S.daily_late_cutoff(S.read_batches(spark, f"{work}/partials"))


def stream_first_purchases(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New buyers as the stream arrives: first landing time and earliest purchase date per customer."""
    i, work, stream = _setup(spark, data_dir, "stream-first", work_dir, source, max_files_per_trigger)
    S.run_batches(
        stream, S.FirstPurchases(i.articles, i.customers, f"{work}/partials", f"{work}/emitted"), f"{work}/_checkpoint"
    )
    return S.first_purchases(S.read_batches(spark, f"{work}/partials"))
