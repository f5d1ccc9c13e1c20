"""Inputs that must be refused, with the reason named."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

import fixture_tables as fx
from vitrine.operators import cleanse, dimensions, subset
from vitrine.plans import products


def _conflicting_articles(spark):
    return fx.articles(spark, fx.ARTICLE_ROWS + [(101, "other colour", 10, 1, "Tops", 1, "Red", "Jersey")])


def test_conflicting_article_fails_reports_lazily(spark):
    acc = cleanse.article_sales(fx.purchases(spark), _conflicting_articles(spark), fx.customers(spark))
    with pytest.raises(PySparkException, match="conflicting rows for article_id 101"):
        products.top_categories(acc).collect()


def test_customer_conflict_on_age_fails(spark):
    rows = fx.CUSTOMER_ROWS + [("c3", "ACTIVE", 42.0, "00123")]
    with pytest.raises(PySparkException, match="c3"):
        dimensions.customer_dimension(fx.customers(spark, rows)).collect()


def test_dates_and_fraction_together_are_refused(spark):
    with pytest.raises(ValueError):
        subset.subset_dataset(*fx.inputs(spark), start="2020-01-01", frac=0.5)
    with pytest.raises(ValueError):
        subset.portable_sample(fx.purchases(spark), 1.5)
    with pytest.raises(ValueError):
        subset.sample_by_month(fx.purchases(spark), -0.1)
