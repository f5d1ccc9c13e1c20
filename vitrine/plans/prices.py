"""The price history of every article."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.cleanse import ACCEPTED_SQL_CTE


def price_episodes(accepted: DataFrame) -> DataFrame:
    """One row per article and span of selling dates with the same price, with the span's sales.

    A date's price is the one most units sold at, of equals the lowest.  ``units`` and
    ``sales`` cover all accepted rows of the span's dates, ``other_price_units`` those sold
    at another price.  Purchases are summed per article, date and price before they are
    shuffled, so what is ordered per article is bounded by the dates.
    """
    sold = accepted.groupBy("article_id", "purchase_date", "price").agg(F.count(F.lit(1)).alias("n"))
    dates = sold.groupBy("article_id", "purchase_date").agg(
        F.max(F.struct("n", (-F.col("price")).alias("low"))).alias("usual"),
        F.sum("n").alias("units"),
        F.sum(F.col("n") * F.col("price")).alias("sales"),
    )
    dates = dates.select("article_id", "purchase_date", (-F.col("usual.low")).alias("price"), "usual.n", "units", "sales")
    own = Window.partitionBy("article_id").orderBy("purchase_date")
    before = F.lag("price").over(own)
    changed = F.when(before == F.col("price"), 0).otherwise(1)
    dates = dates.withColumn("previous_price", before).withColumn("changed", changed)
    dates = dates.withColumn("episode", F.sum("changed").over(own))
    spans = dates.groupBy("article_id", "episode").agg(
        F.min("purchase_date").alias("start_date"),
        F.max("purchase_date").alias("end_date"),
        F.max("price").alias("price"),
        F.min_by("previous_price", "purchase_date").alias("previous_price"),
        F.sum("units").alias("units"),
        (F.sum("units") - F.sum("n")).alias("other_price_units"),
        F.sum("sales").alias("sales"),
    )
    return spans.drop("episode")


PRICE_EPISODES_SQL = "WITH" + ACCEPTED_SQL_CTE + """,
daily AS (
  SELECT article_id, purchase_date, price,
         row_number() OVER (PARTITION BY article_id, purchase_date ORDER BY count(*) DESC, price) AS place
  FROM accepted GROUP BY 1, 2, 3
),
usual AS (
  SELECT *, lag(price) OVER (PARTITION BY article_id ORDER BY purchase_date) AS previous_price FROM daily WHERE place = 1
),
starts AS (
  SELECT article_id, purchase_date AS start_date, price, previous_price,
         lead(purchase_date) OVER (PARTITION BY article_id ORDER BY purchase_date) AS next_start
  FROM usual WHERE previous_price IS NULL OR previous_price <> price
)
SELECT s.article_id, s.start_date, max(a.purchase_date) AS end_date, s.price, s.previous_price, count(*) AS units,
       count(*) FILTER (WHERE a.price <> s.price) AS other_price_units, sum(a.price) AS sales
FROM starts s JOIN accepted a ON a.article_id = s.article_id AND a.purchase_date >= s.start_date
  AND (s.next_start IS NULL OR a.purchase_date < s.next_start)
GROUP BY s.article_id, s.start_date, s.price, s.previous_price
"""
