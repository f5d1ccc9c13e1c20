"""The star as a series of versions: each publish is complete, and earlier ones stay readable."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.cleanse import ACCEPTED_ARTICLES_SQL_CTE
from vitrine.operators.dimensions import article_dimension, customer_dimension, raise_on_dimension_conflicts
from vitrine.plans.star import Star, key_purchases, star_of
from vitrine.plans.warehouse import build_and_stage, read_star
from vitrine.versioning import record_version, version_folder

#: Landing times up to which the purchase log is published, before all of it is.
CUTOFFS = (dt.datetime(2023, 7, 1), dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1))


def publish_star(star: Star, root: str) -> int:
    """Write a star's tables, validate them and make them the next version."""
    folder, staged = build_and_stage(star, root)
    return record_version(staged.f_transactions.sparkSession, root, folder)


def open_star(spark: SparkSession, root: str, version: int | None = None) -> Star:
    """All tables of one version, by default the latest when called; later publishes don't change them."""
    return read_star(spark, version_folder(spark, root, version))


def publish_star_versions(
    purchases: DataFrame,
    articles: DataFrame,
    customers: DataFrame,
    root: str,
    cutoffs: Sequence[dt.datetime] = CUTOFFS,
) -> list[int]:
    """Publish the star once for the rows that landed before each cutoff and once for all rows.

    Returns the versions' numbers.  The log is joined with the dimensions once for all of them.
    """
    raise_on_dimension_conflicts(articles, customers)
    d_article, d_customer = article_dimension(articles), customer_dimension(customers)
    keyed = key_purchases(purchases, d_article, d_customer)
    parts = [keyed.where(F.col("ingest_ts") < F.lit(c).cast("timestamp_ntz")) for c in cutoffs]
    return [publish_star(star_of(part, d_article, d_customer), root) for part in [*parts, keyed]]


def monthly_facts(star: Star) -> DataFrame:
    """Facts and sales of a star per month."""
    digits = F.col("date_key").cast("string")
    month = F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2))
    return star.f_transactions.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("price").alias("sales")
    )


STAR_VERSIONS_SQL = "WITH" + ACCEPTED_ARTICLES_SQL_CTE + """,
cutoffs(version, landed_before) AS (
  VALUES (1, TIMESTAMP '2023-07-01'), (2, TIMESTAMP '2024-01-01'), (3, TIMESTAMP '2024-07-01'), (4, NULL)
)
SELECT c.version, a.month, count(*) AS fact_rows, sum(a.price) AS sales
FROM cutoffs c JOIN accepted_articles a ON c.landed_before IS NULL OR a.ingest_ts < c.landed_before
GROUP BY 1, 2
"""
