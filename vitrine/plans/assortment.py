"""How articles sell over their life, and which product types are bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.cleanse import ACCEPTED_ARTICLES_SQL_CTE, ACCEPTED_SQL_CTE
from vitrine.plans.products import BASKET_KEY
from vitrine.workspace import run_dir

#: Days from an article's first sale that count as its launch.
LAUNCH_DAYS = 28
#: Share of all baskets that must hold a set of product types, as baskets in so many.
SUPPORT_ONE_IN = 200


def article_lifecycle(accepted: DataFrame, articles: DataFrame) -> DataFrame:
    """One row per catalogue article: first and last sale, launch units and units below full price.

    Units are counted per article, date and price first; both later steps work on these
    counts.  Articles that never sold have zero units and no dates.
    """
    sold = accepted.groupBy("article_id", "purchase_date", "price").agg(F.count(F.lit(1)).alias("n"))
    totals = sold.groupBy("article_id").agg(
        F.min("purchase_date").alias("first_date"),
        F.max("purchase_date").alias("last_date"),
        F.sum("n").alias("units"),
        F.sum(F.col("price") * F.col("n")).alias("sales"),
        F.max("price").alias("full_price"),
    )
    launch = F.col("purchase_date") < F.date_add("first_date", LAUNCH_DAYS)
    parts = sold.join(totals.select("article_id", "first_date", "full_price"), "article_id").groupBy("article_id").agg(
        F.sum(F.when(launch, F.col("n")).otherwise(0)).alias("launch_units"),
        F.sum(F.when(F.col("price") < F.col("full_price"), F.col("n")).otherwise(0)).alias("markdown_units"),
    )
    rows = articles.select("article_id").distinct().join(totals, "article_id", "left").join(parts, "article_id", "left")
    return rows.fillna(0, ["units", "sales", "launch_units", "markdown_units"]).select(
        "article_id", "first_date", "last_date", "units", "sales", "launch_units", "full_price", "markdown_units"
    )


ARTICLE_LIFECYCLE_SQL = "WITH" + ACCEPTED_SQL_CTE + """,
seen AS (
  SELECT *, min(purchase_date) OVER (PARTITION BY article_id) AS first_date,
         max(price) OVER (PARTITION BY article_id) AS full_price
  FROM accepted
)
SELECT i.article_id, min(s.first_date) AS first_date, max(s.purchase_date) AS last_date, count(s.price) AS units,
       coalesce(sum(s.price), 0) AS sales, count(*) FILTER (WHERE s.purchase_date <= s.first_date + 27) AS launch_units,
       max(s.full_price) AS full_price, count(*) FILTER (WHERE s.price < s.full_price) AS markdown_units
FROM (SELECT DISTINCT article_id FROM articles) i LEFT JOIN seen s USING (article_id)
GROUP BY i.article_id
"""


def product_type_rules(accepted_articles: DataFrame, one_in: int = SUPPORT_ONE_IN) -> DataFrame:
    """Which product types are bought together, for every set held by one basket in ``one_in`` or more.

    One row per set and member: how often the baskets with the other members
    (``antecedent``) hold this one (``consequent``) too.  Baskets are mined by
    frequent-pattern growth, so sets of any size are found without pairing items.
    A basket's set of types is bounded by the catalogue's types.
    """
    spark = accepted_articles.sparkSession
    path = run_dir(spark, "baskets")
    accepted_articles.groupBy(*BASKET_KEY).agg(F.collect_set("product_type_no").alias("items")).select(
        "items"
    ).write.parquet(path)
    baskets = spark.read.parquet(path)
    total = baskets.count()
    # Slightly less than the support asked for, so that rounding drops no set; the exact test follows.
    mined = FPGrowth(itemsCol="items", minSupport=(1 - 1e-9) / one_in).fit(baskets).freqItemsets
    found = mined.where(F.col("freq") * one_in >= total).select(F.array_sort("items").alias("items"), "freq")
    path = run_dir(spark, "frequent-sets")
    found.write.parquet(path)
    found = spark.read.parquet(path)

    rules = found.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent"))
    rules = rules.withColumn("others", F.array_remove("items", F.col("consequent")))
    # Every part of a frequent set is frequent itself, so both joins find all partners.
    others = found.select(F.col("items").alias("others"), F.col("freq").alias("with_others"))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("with_one"))
    confidence = F.col("freq") / F.col("with_others")
    return rules.join(others, "others").join(single, "consequent").select(
        F.array_join("others", ",").alias("antecedent"),
        F.col("consequent").cast("int").alias("consequent"),
        F.col("freq").alias("baskets"),
        (F.col("freq") / F.lit(total)).alias("support"),
        confidence.alias("confidence"),
        (confidence * F.lit(total) / F.col("with_one")).alias("lift"),
    )


PRODUCT_TYPE_RULES_SQL = "WITH RECURSIVE" + ACCEPTED_ARTICLES_SQL_CTE + """,
held AS (
  SELECT DISTINCT customer_id || '|' || purchase_date || '|' || sales_channel_id AS basket, product_type_no AS item
  FROM accepted_articles
),
total AS (SELECT count(DISTINCT basket) AS n FROM held),
items AS (SELECT basket, item FROM held WHERE item IS NOT NULL),
sets AS (
  SELECT basket, [item] AS members, item AS last FROM items
  UNION ALL
  SELECT s.basket, list_append(s.members, i.item), i.item FROM sets s JOIN items i ON i.basket = s.basket AND i.item > s.last
),
counts AS (SELECT members, count(*) AS baskets FROM sets GROUP BY 1),
rules AS (
  SELECT members, baskets, unnest(members) AS consequent FROM counts, total
  WHERE len(members) > 1 AND baskets * 200 >= n
),
parts AS (SELECT *, list_filter(members, lambda x: x <> consequent) AS others FROM rules)
SELECT array_to_string(others, ',') AS antecedent, CAST(consequent AS INTEGER) AS consequent, p.baskets,
       p.baskets / n AS support, p.baskets / o.baskets AS confidence, p.baskets / o.baskets / (c.baskets / n) AS lift
FROM parts p JOIN counts o ON o.members = p.others JOIN counts c ON c.members = [p.consequent], total
"""
