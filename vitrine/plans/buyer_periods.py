"""Exact buyers of any range of dates, from a stored summary that doesn't grow with the log.

A buyer counts once in a period: at the first purchase date that lies in it, which is the
one whose previous date lies before the period.  The summary therefore counts, per slice,
how many buyers bought on a date after having last bought on another.  Its size is bounded
by the pairs of dates, however many buyers there are, and adding up the right counts gives
the distinct buyers of a period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.cleanse import ACCEPTED_ARTICLES_SQL_CTE
from vitrine.plans.sales import channel_name

PERIOD_DAYS = (7, 28, 365)


def _held(accepted_articles: DataFrame) -> DataFrame:
    """Each buyer's purchase dates per channel and product group, once each, dealt out by buyer.

    A row counts in three slices, so there are three times the usual partitions: a task
    then sorts no more rows than it was dealt elsewhere.
    """
    spark = accepted_articles.sparkSession
    rows = accepted_articles.select("customer_id", F.col("purchase_date").alias("date"), "sales_channel_id", "product_group_name")
    return rows.distinct().repartition(3 * int(spark.conf.get("spark.sql.shuffle.partitions")), "customer_id")


def summarise_buyers(accepted_articles: DataFrame, folder: str) -> DataFrame:
    """Write the summary (slice, value, date, previous, buyers) under a new ``folder`` and return it.

    ``slice`` is all, channel_name or product_group_name, ``value`` the label there.
    ``previous`` is null for buyers who had never bought in the slice before ``date``.
    """
    spark = accepted_articles.sparkSession

    def label(name: str, value) -> F.Column:
        return F.struct(F.lit(name).alias("slice"), value.cast("string").alias("value"))

    labels = F.array(
        label("all", F.lit(None)),
        label("channel_name", channel_name("sales_channel_id")),
        label("product_group_name", F.col("product_group_name")),
    )
    dates = _held(accepted_articles).select("customer_id", "date", F.explode(labels).alias("of"))
    dates = dates.select("customer_id", "of.*", "date")
    before = F.lag("date").over(Window.partitionBy("customer_id", "slice", "value").orderBy("date"))
    summary = dates.select("slice", "value", "date", before.alias("previous"))
    # Purchases of one date in several channels or groups count once.
    summary = summary.where(F.col("previous").isNull() | (F.col("previous") < F.col("date")))
    summary.groupBy("slice", "value", "date", "previous").agg(F.count(F.lit(1)).alias("buyers")).write.parquet(folder)
    return read_summary(spark, folder)


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """A summary written before."""
    return spark.read.schema("slice string, value string, date date, previous date, buyers long").parquet(folder)


def buyers_between(summary: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct buyers per slice and value from ``start`` to ``end``, both included."""
    first = F.col("date").between(F.lit(start), F.lit(end)) & (F.col("previous").isNull() | (F.col("previous") < F.lit(start)))
    return summary.where(first).groupBy("slice", "value").agg(F.sum("buyers").alias("buyers"))


def buyers_any_period(summary: DataFrame, days: Sequence[int] = PERIOD_DAYS) -> DataFrame:
    """Distinct buyers of every period of ``days`` days that ends on a date of the summary's span.

    One row (end_date, days, slice, value, buyers) for each period with a purchase.
    A count of the summary belongs to the periods that end from one date to another, so
    it is added at the first and taken off after the last.
    """
    latest = F.lit(summary.agg(F.max("date")).first()[0]).cast("date")
    counts = summary.withColumn("days", F.explode(F.array(*[F.lit(d) for d in days])))
    enters = F.greatest("date", F.date_add("previous", F.col("days")))
    steps = F.explode(
        F.array(
            F.struct(enters.alias("end_date"), F.col("buyers").alias("change")),
            F.struct(F.date_add("date", F.col("days")).alias("end_date"), (-F.col("buyers")).alias("change")),
        )
    )
    changes = counts.select("slice", "value", "days", steps.alias("step")).where(F.col("step.end_date") <= latest)
    key = ["slice", "value", "days"]
    changes = changes.groupBy(*key, "step.end_date").agg(F.sum("step.change").alias("change"))
    upto = Window.partitionBy(*key).orderBy("end_date")
    until = F.coalesce(F.date_sub(F.lead("end_date").over(upto), 1), latest)
    levels = changes.select(*key, "end_date", until.alias("until"), F.sum("change").over(upto).alias("buyers"))
    levels = levels.where("buyers > 0")
    ends = F.explode(F.sequence("end_date", "until"))
    return levels.select(ends.alias("end_date"), F.col("days").cast("int").alias("days"), "slice", "value", "buyers")


BUYERS_ANY_PERIOD_SQL = "WITH" + ACCEPTED_ARTICLES_SQL_CTE + """,
held AS (
  SELECT DISTINCT purchase_date, customer_id, unnest([
    {'slice': 'all', 'value': NULL},
    {'slice': 'channel_name', 'value': CASE sales_channel_id WHEN 1 THEN 'Store' ELSE 'Online' END},
    {'slice': 'product_group_name', 'value': product_group_name}]) AS part
  FROM accepted_articles
),
ends AS (
  SELECT CAST(unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)) AS DATE) AS end_date
  FROM accepted
),
periods AS (SELECT end_date, unnest([7, 28, 365]) AS days FROM ends)
SELECT p.end_date, p.days, h.part.slice AS slice, h.part.value AS value, count(DISTINCT h.customer_id) AS buyers
FROM periods p JOIN held h ON h.purchase_date BETWEEN p.end_date - p.days + 1 AND p.end_date
GROUP BY 1, 2, 3, 4
"""
