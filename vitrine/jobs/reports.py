"""Customer and product reports as jobs over a data folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.jobs.common import accepted, accepted_articles, article_sales, inputs
from vitrine.operators.cleanse import accepted_purchases, accepted_rows
from vitrine.plans import (
    approx,
    assortment,
    buyer_periods,
    customers,
    prices,
    products,
    recommendations,
    repairs,
    returning,
    segments,
    slices,
    trend_breaks,
    weighted_sample,
)
from vitrine.workspace import run_dir, settle


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's first purchase date and month over the whole history."""
    return customers.first_purchase(accepted(spark, data_dir))


def new_vs_returning_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: buyers, new buyers, returning buyers and the returning share."""
    return customers.new_vs_returning_monthly(accepted(spark, data_dir))


def new_vs_returning_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar year: buyers, new buyers, returning buyers and the returning share."""
    return customers.new_vs_returning_yearly(accepted(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers of each first-purchase month active in each later month, and their share of the cohort."""
    return customers.cohort_matrix(accepted(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of each first-purchase cohort in each later month, total and per cohort member."""
    return customers.cohort_revenue(accepted(spark, data_dir))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per buyer: first and last date, visits, units, spend, active months, online share."""
    return customers.customer_lifetime_summary(accepted(spark, data_dir))


def days_to_second_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers by days from first to second purchase date, in five fixed buckets."""
    return customers.days_to_second_purchase(accepted(spark, data_dir))


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer base per ten-year age band, unknown ages as their own band."""
    return customers.age_distribution(inputs(spark, data_dir).customers)


def sales_by_age_band_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, units and buyers per buyer age band and channel."""
    i = inputs(spark, data_dir)
    rows = accepted_purchases(i.purchases, i.articles, i.customers)
    return customers.sales_by_age_band_channel(rows, i.customers)


def top_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 postal areas with the most buyers, with their sales."""
    i = inputs(spark, data_dir)
    rows = accepted_purchases(i.purchases, i.articles, i.customers)
    return customers.top_postal_codes(rows, i.customers)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten product groups, colours and garment groups with the highest sales."""
    return products.top_categories(article_sales(spark, data_dir))


def top_articles_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling articles by units within each product group."""
    return products.top_articles_per_group(article_sales(spark, data_dir))


def season_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of each product group in winter, spring, summer and autumn."""
    return products.season_matrix(article_sales(spark, data_dir, "month"))


def season_matrix_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of each colour and garment group in winter, spring, summer and autumn."""
    return products.season_matrix_by_attribute(article_sales(spark, data_dir, "month"))


def price_trend_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales, units and average price per product group."""
    return products.price_trend_by_group(article_sales(spark, data_dir, "month"))


def online_share_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and online sales per product group and the online share."""
    return products.online_share_by_group(article_sales(spark, data_dir, "sales_channel_id"))


def buyers_by_product_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers and units per product group and month."""
    return products.buyers_by_product_group(accepted_articles(spark, data_dir))


def sales_cube_group_channel_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, units and buyers by year, channel and product group."""
    return products.sales_cube_group_channel_year(accepted_articles(spark, data_dir))


def basket_summary_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: baskets, items and value per basket, and the largest basket."""
    return products.basket_summary_monthly(accepted(spark, data_dir))


def co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 article pairs bought together in the most baskets."""
    return products.co_purchase_pairs(accepted(spark, data_dir))


def approx_buyers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per month from a mergeable sketch."""
    return approx.approx_buyers_by_month(accepted(spark, data_dir))


def approx_price_quantiles_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles and 95th percentile per product group."""
    return approx.approx_price_quantiles_by_group(accepted_articles(spark, data_dir))


def approx_heavy_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles that each take at least one percent of all units sold."""
    return approx.approx_heavy_articles(accepted(spark, data_dir))


def sales_forecast_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's sales per product group from its monthly history."""
    return approx.sales_forecast_by_group(accepted_articles(spark, data_dir))


def repeat_purchase_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each product group's buyers who buy in the group again within 90 days."""
    return products.repeat_purchase_rate_by_group(accepted_articles(spark, data_dir))


def price_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, sales and unit share per price band, month and channel."""
    return products.price_band_mix(accepted(spark, data_dir))


def measures_by_attribute(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Sales, buyers, prior-year sales and retention of a period per value of every attribute."""
    i = inputs(spark, data_dir)
    return slices.measures_by_attribute(i.purchases, i.articles, i.customers, start, end)


def article_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sale, launch units and marked-down units of every catalogue article."""
    return assortment.article_lifecycle(accepted(spark, data_dir), inputs(spark, data_dir).articles)


def product_type_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product types bought together in one basket, in sets of any size, and how strongly."""
    return assortment.product_type_rules(accepted_articles(spark, data_dir))


def repurchase_scores(
    spark: SparkSession, data_dir: str, cutoff: dt.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """Every buyer's probability of buying again within 90 days of ``cutoff``, and whether they did.

    How well the scores rank the buyers, and their mean, are kept under ``quality`` beside them.
    """
    out_dir = out_dir or run_dir(spark, "repurchase")
    returning.repurchase_scores(accepted(spark, data_dir), cutoff).write.parquet(f"{out_dir}/scores")
    scores = spark.read.parquet(f"{out_dir}/scores")
    returning.score_quality(scores).write.parquet(f"{out_dir}/quality")
    return scores


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer's segment, 1 to 5, by how recently, how often and for how much they buy."""
    return segments.customer_segments(accepted(spark, data_dir))


def article_recommendations(
    spark: SparkSession, data_dir: str, cutoff: dt.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """Twelve articles for every customer as of ``cutoff``, and whether each was bought in the next 28 days.

    The share of buyers that they reached is kept under ``reach``, beside that of the bestsellers.
    """
    out_dir = out_dir or run_dir(spark, "recommendations")
    register, articles = inputs(spark, data_dir).customers, inputs(spark, data_dir).articles
    # The group only hints at taste, so an article listed under two of them takes the first.
    groups = articles.groupBy("article_id").agg(F.min("product_group_name").alias("product_group_name"))
    # Both tables are read several times from here on, the log only once.
    rows = accepted(spark, data_dir).select("customer_id", "article_id", "purchase_date")
    rows = settle(rows.join(F.broadcast(groups), "article_id"), "recommendation-purchases")
    recommendations.article_recommendations(rows, register, cutoff).write.parquet(f"{out_dir}/articles")
    recommended = spark.read.parquet(f"{out_dir}/articles")
    recommendations.recommendation_reach(recommended, rows, cutoff).write.parquet(f"{out_dir}/reach")
    return recommended


def time_to_next_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon buyers return after their first, second and later visits."""
    return returning.time_to_next_purchase(accepted(spark, data_dir))


def buyers_any_period(
    spark: SparkSession, data_dir: str, days: Sequence[int] = buyer_periods.PERIOD_DAYS, out_dir: str | None = None
) -> DataFrame:
    """Distinct buyers of the last 7, 28 and 365 days on every date: all, per channel and per product group.

    The summary that answers any other period is written to ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "buyer-summary")
    return buyer_periods.buyers_any_period(buyer_periods.summarise_buyers(accepted_articles(spark, data_dir), out_dir), days)


def price_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spans of dates in which each article sold at one price, with their sales."""
    return prices.price_episodes(accepted(spark, data_dir))


def sales_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of weeks in which a product group's sales kept one level against the year before."""
    return trend_breaks.sales_trend_breaks(accepted_articles(spark, data_dir))


def suggest_customer_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered customers whose id is at most one character away from a purchase's unknown id."""
    i = inputs(spark, data_dir)
    return repairs.suggest_customer_repairs(i.purchases, i.customers)


def fixed_size_sales_sample(spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 42) -> DataFrame:
    """``size`` purchases per month that estimate the sales of any selection, with error bars."""
    i = inputs(spark, data_dir)
    return weighted_sample.fixed_size_sales_sample(accepted_rows(i.purchases, i.articles, i.customers), size, seed)
