"""Input wiring shared by the jobs: read the raw tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import cleanse
from vitrine.operators.cleanse import accepted_purchases, accepted_with_articles
from vitrine.sources.tables import Inputs, load_inputs


def inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """The raw tables of a data folder."""
    return load_inputs(spark, data_dir)


def accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted purchases of a data folder."""
    i = load_inputs(spark, data_dir)
    return accepted_purchases(i.purchases, i.articles, i.customers)


def accepted_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted purchases of a data folder with article attributes."""
    i = load_inputs(spark, data_dir)
    return accepted_with_articles(i.purchases, i.articles, i.customers)


def article_sales(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    """Sales of a data folder per article and ``by``, with article attributes."""
    i = load_inputs(spark, data_dir)
    return cleanse.article_sales(i.purchases, i.articles, i.customers, *by)
