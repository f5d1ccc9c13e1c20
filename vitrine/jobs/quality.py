"""Data-quality and cleansing jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.jobs.common import inputs
from vitrine.operators import cleanse, quality
from vitrine.sources import files
from vitrine.workspace import run_dir


def read_purchase_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase log in typed columns (date, month, NaN price as null, widened channel), every row kept."""
    return cleanse.purchase_log(inputs(spark, data_dir).purchases)


def quarantine_bad_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write purchase rows that cannot become facts, unchanged, with the first reason they fail; returns them."""
    i, path = inputs(spark, data_dir), out_dir or run_dir(spark, "quarantine")
    rejected = cleanse.quarantine(i.purchases, i.articles, i.customers)
    files.write_parquet(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path)


def check_foreign_keys(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Purchase rows per constraint (date, article, customer, channel) with no dimension row; a load is refused when any is above 0."""
    i = inputs(spark, data_dir)
    return quality.check_foreign_keys(i.purchases, i.articles, i.customers, start, end)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article and customer ids that occur more than once, with how many distinct warehouse rows they have."""
    i = inputs(spark, data_dir)
    return quality.check_unique_keys(i.articles, i.customers)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column the warehouse requires (NaN price counts as missing)."""
    i = inputs(spark, data_dir)
    return quality.check_not_null(i.purchases, i.articles, i.customers)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, accepted and rejected per purchase month, including a row for rows without a date."""
    i = inputs(spark, data_dir)
    return quality.load_audit(i.purchases, i.articles, i.customers)


def rejects_by_reason_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per purchase month and reason, to watch the quality of each load."""
    i = inputs(spark, data_dir)
    return quality.rejects_by_reason_monthly(i.purchases, i.articles, i.customers)
