"""Sales reports as jobs over a data folder holding purchases, articles and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.jobs.common import accepted, inputs
from vitrine.operators.cleanse import accepted_purchases
from vitrine.plans import sales


def monthly_sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship dashboard query: sales, units, average price and buyers per month and channel."""
    return sales.monthly_sales_by_channel(accepted(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: sales, units, average price, buyers and the customer base."""
    i = inputs(spark, data_dir)
    return sales.overview_kpis(accepted_purchases(i.purchases, i.articles, i.customers), i.customers)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month's sales, units and average price with prior-year sales and growth."""
    return sales.monthly_trend(accepted(spark, data_dir))


def daily_sales_with_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales beside the same day a year earlier (29 February looks up 28 February)."""
    return sales.daily_sales_with_prior_year(accepted(spark, data_dir))


def channel_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and online shares of each month's sales."""
    return sales.channel_share_monthly(accepted(spark, data_dir))


def seasonality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per month of the year, indexed to the average month."""
    return sales.seasonality_by_month(accepted(spark, data_dir))


def seasonality_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per ISO week number, indexed to the average week."""
    return sales.seasonality_by_week(accepted(spark, data_dir))


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, units and buyers per ISO week."""
    return sales.weekly_sales(accepted(spark, data_dir))


def rolling_28_day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of every day with the trailing 28-day total."""
    return sales.rolling_28_day_sales(accepted(spark, data_dir))


def year_to_date_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date sales per month beside the same period a year earlier."""
    return sales.year_to_date_sales(accepted(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows land in the log per purchase month, to judge when a month can be closed."""
    return sales.late_arrival_report(inputs(spark, data_dir).purchases)
