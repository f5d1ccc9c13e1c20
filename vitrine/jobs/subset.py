"""Subset jobs: date filters, samples, semi joins and staged subsets over a data folder.

Jobs that stage output write under a new folder in the shared checkpoint
folder unless ``out_dir`` is given, and return the staged rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.jobs.common import inputs
from vitrine.operators import subset as ops
from vitrine.plans.staging import stage_subset
from vitrine.workspace import run_dir


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest purchase dates of the log."""
    return ops.date_bounds(inputs(spark, data_dir).purchases)


def filter_date_range(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Purchase rows dated within [start, end]; no bounds keeps every dated row."""
    return ops.filter_date_range(inputs(spark, data_dir).purchases, start, end)


def filter_trailing_months(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """Purchase rows of the last ``months`` calendar months of the log."""
    return ops.filter_trailing_months(inputs(spark, data_dir).purchases, months)


def sample_by_month(spark: SparkSession, data_dir: str, frac: float = 0.1, seed: int = 42) -> DataFrame:
    """An independent seeded Bernoulli sample of purchase rows (10% by default)."""
    return ops.sample_by_month(inputs(spark, data_dir).purchases, frac, seed)


def _trailing(spark: SparkSession, data_dir: str) -> ops.Subset:
    i = inputs(spark, data_dir)
    return ops.subset_dataset(i.purchases, i.articles, i.customers)


def retained_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct article and customer ids referenced by the default trailing subset."""
    return ops.retained_keys(_trailing(spark, data_dir).purchases)


def semi_join_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows referenced by the default trailing subset."""
    return _trailing(spark, data_dir).articles


def semi_join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows referenced by the default trailing subset."""
    return _trailing(spark, data_dir).customers


def sample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and kept, articles and customers kept by the default trailing subset."""
    i = inputs(spark, data_dir)
    return ops.sample_summary(i.purchases, ops.subset_dataset(i.purchases, i.articles, i.customers))


def _staged(spark, data_dir, name, out_dir, fmt, cut_with) -> DataFrame:
    i = inputs(spark, data_dir)
    cut = cut_with(i.purchases, i.articles, i.customers)
    staged = stage_subset(cut, out_dir or run_dir(spark, name), fmt)
    return staged.purchases


def subset_by_date_range(
    spark: SparkSession,
    data_dir: str,
    start=None,
    end=None,
    out_dir: str | None = None,
    fmt: str = "parquet",
    frac: float | None = None,
) -> DataFrame:
    """Stage the rows of a date range (no bounds: every dated row) with their articles and customers."""
    if frac is not None:
        raise ValueError("a date range cannot be combined with a sampling fraction")
    return _staged(
        spark, data_dir, "subset-date-range", out_dir, fmt,
        lambda p, a, c: ops.subset_by_dates(p, a, c, start, end),
    )


def subset_trailing_six_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Stage the default subset: the six calendar months ending on the latest purchase date."""
    return _staged(spark, data_dir, "subset-trailing", out_dir, fmt, ops.subset_trailing)


def subset_by_fraction(
    spark: SparkSession,
    data_dir: str,
    frac: float = 0.1,
    seed: int = 42,
    out_dir: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Stage a seeded, engine- and layout-independent sample (10% by default)."""
    return _staged(
        spark, data_dir, "subset-fraction", out_dir, fmt,
        lambda p, a, c: ops.subset_by_fraction(p, a, c, frac, seed),
    )
