"""Product reports over accepted purchases joined to article attributes.

The input is ``article_sales`` (sums per article, for reports of sales and units)
or ``accepted_with_articles`` (one row per accepted purchase, for reports that count
buyers), both with the article's warehouse attributes.  A null label is a label of its own.

Top-k per group uses ``row_number() <= k`` over a window partitioned by the
group.  Spark plans that as a partial group limit before the shuffle and a
final one after it, so each task sends at most k rows per group and a group
holding a third of all rows is never gathered into one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import SEASONS, season
from vitrine.functions.numeric import safe_divide
from vitrine.operators.cleanse import ACCEPTED_ARTICLES_SQL_CTE, ACCEPTED_SQL_CTE
from vitrine.plans.sales import buyer_rollup, channel_name

CATEGORY_ATTRIBUTES = ("product_group_name", "colour_group_name", "garment_group_name")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order)."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


def top_categories(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k labels with the highest sales for product group, colour and garment group.

    ``sales`` has a row per article.  Labels are ranked by exact sums, so equal sales tie.
    """
    pairs = F.array(
        *[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("label")) for a in CATEGORY_ATTRIBUTES]
    )
    rows = sales.select(F.inline(pairs), "price", "exact", "units")
    agg = rows.groupBy("attribute", "label").agg(
        F.sum("price").alias("sales"), F.sum("exact").alias("exact"), F.sum("units").alias("units")
    )
    top = top_k_per_group(
        agg, ["attribute"], [F.col("exact").desc(), F.col("label").asc_nulls_first()], k
    )
    return top.select("attribute", "rank", "label", "sales", "units")


TOP_CATEGORIES_SQL = "WITH" + ACCEPTED_ARTICLES_SQL_CTE + """,
rows AS (
  SELECT 'product_group_name' AS attribute, product_group_name AS label, price FROM accepted_articles
  UNION ALL SELECT 'colour_group_name', colour_group_name, price FROM accepted_articles
  UNION ALL SELECT 'garment_group_name', garment_group_name, price FROM accepted_articles
),
agg AS (SELECT attribute, label, sum(price) AS sales, count(*) AS units FROM rows GROUP BY 1, 2),
ranked AS (
  SELECT attribute, CAST(row_number() OVER (PARTITION BY attribute ORDER BY sales DESC, label ASC NULLS FIRST) AS INTEGER) AS rank,
         label, sales, units FROM agg
)
SELECT * FROM ranked WHERE rank <= 10
"""


def top_articles_per_group(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling articles by units within each product group; ``sales`` has a row per article."""
    agg = sales.select("product_group_name", "article_id", "units", F.col("price").alias("sales"))
    top = top_k_per_group(
        agg, ["product_group_name"], [F.col("units").desc(), F.col("article_id").asc()], k
    )
    return top.select("product_group_name", "rank", "article_id", "units", "sales")


TOP_ARTICLES_PER_GROUP_SQL = "WITH" + ACCEPTED_ARTICLES_SQL_CTE + """,
agg AS (SELECT product_group_name, article_id, count(*) AS units, sum(price) AS sales
        FROM accepted_articles GROUP BY 1, 2),
ranked AS (
  SELECT product_group_name,
         CAST(row_number() OVER (PARTITION BY product_group_name ORDER BY units DESC, article_id) AS INTEGER) AS rank,
         article_id, units, sales FROM agg
)
SELECT * FROM ranked WHERE rank <= 5
"""


def season_matrix(sales: DataFrame) -> DataFrame:
    """Sales of each product group in each season, summed over all years; ``sales`` is per article and month."""
    return season_matrix_by_attribute(sales, ("product_group_name",)).drop("attribute").withColumnRenamed(
        "label", "product_group_name"
    )


def season_matrix_by_attribute(
    sales: DataFrame, attributes: tuple[str, ...] = ("colour_group_name", "garment_group_name")
) -> DataFrame:
    """Sales of each label of each attribute in each season; ``sales`` is per article and month."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("label")) for a in attributes])
    first_day = F.to_date(F.concat("month", F.lit("-01")))
    rows = sales.select(F.inline(pairs), season(first_day).alias("season"), "price")
    return rows.groupBy("attribute", "label").pivot("season", list(SEASONS)).agg(F.sum("price"))


SEASON_MATRIX_BY_ATTRIBUTE_SQL = "WITH" + ACCEPTED_ARTICLES_SQL_CTE + """,
s AS (
  SELECT 'colour_group_name' AS attribute, colour_group_name AS label, price, month(purchase_date) AS m FROM accepted_articles
  UNION ALL SELECT 'garment_group_name', garment_group_name, price, month(purchase_date) FROM accepted_articles
)
SELECT attribute, label,
       sum(price) FILTER (WHERE m IN (12, 1, 2)) AS winter,
       sum(price) FILTER (WHERE m IN (3, 4, 5)) AS spring,
       sum(price) FILTER (WHERE m IN (6, 7, 8)) AS summer,
       sum(price) FILTER (WHERE m IN (9, 10, 11)) AS autumn
FROM s GROUP BY 1, 2
"""


SEASON_MATRIX_SQL = "WITH" + ACCEPTED_ARTICLES_SQL_CTE + """,
s AS (
  SELECT product_group_name, price,
         CASE WHEN month(purchase_date) IN (12, 1, 2) THEN 'winter'
              WHEN month(purchase_date) IN (3, 4, 5) THEN 'spring'
              WHEN month(purchase_date) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
  FROM accepted_articles
)
SELECT product_group_name,
       sum(price) FILTER (WHERE season = 'winter') AS winter,
       sum(price) FILTER (WHERE season = 'spring') AS spring,
       sum(price) FILTER (WHERE season = 'summer') AS summer,
       sum(price) FILTER (WHERE season = 'autumn') AS autumn
FROM s GROUP BY 1
"""


def price_trend_by_group(sales: DataFrame) -> DataFrame:
    """Monthly sales, units and average price per product group; ``sales`` is per article and month."""
    agg = sales.groupBy("month", "product_group_name").agg(
        F.sum("price").alias("sales"), F.sum("units").alias("units")
    )
    return agg.select(
        "month", "product_group_name", "sales", "units", safe_divide("sales", "units").alias("avg_price")
    )


PRICE_TREND_BY_GROUP_SQL = "WITH" + ACCEPTED_ARTICLES_SQL_CTE + """
SELECT month, product_group_name, sum(price) AS sales, count(*) AS units, sum(price) / count(*) AS avg_price
FROM accepted_articles GROUP BY 1, 2
"""


def online_share_by_group(sales: DataFrame) -> DataFrame:
    """Store and online sales per product group and the online share; ``sales`` is per article and channel."""
    ch = F.col("sales_channel_id")
    agg = sales.groupBy("product_group_name").agg(
        F.coalesce(F.sum(F.when(ch == 1, F.col("price"))), F.lit(0.0)).alias("store_sales"),
        F.coalesce(F.sum(F.when(ch == 2, F.col("price"))), F.lit(0.0)).alias("online_sales"),
    )
    total = F.col("store_sales") + F.col("online_sales")
    return agg.select(
        "product_group_name", "store_sales", "online_sales", safe_divide("online_sales", total).alias("online_share")
    )


ONLINE_SHARE_BY_GROUP_SQL = "WITH" + ACCEPTED_ARTICLES_SQL_CTE + """,
agg AS (
  SELECT product_group_name,
         coalesce(sum(price) FILTER (WHERE sales_channel_id = 1), 0.0) AS store_sales,
         coalesce(sum(price) FILTER (WHERE sales_channel_id = 2), 0.0) AS online_sales
  FROM accepted_articles GROUP BY 1
)
SELECT product_group_name, store_sales, online_sales,
       online_sales / NULLIF(store_sales + online_sales, 0) AS online_share
FROM agg
"""


def buyers_by_product_group(accepted_articles: DataFrame) -> DataFrame:
    """Distinct buyers and units per product group and month."""
    agg = buyer_rollup(accepted_articles, ["month", "product_group_name"])
    return agg.select("month", "product_group_name", "buyers", "units")


BUYERS_BY_PRODUCT_GROUP_SQL = "WITH" + ACCEPTED_ARTICLES_SQL_CTE + """
SELECT month, product_group_name, count(DISTINCT customer_id) AS buyers, count(*) AS units
FROM accepted_articles GROUP BY 1, 2
"""


def sales_cube_group_channel_year(accepted_articles: DataFrame) -> DataFrame:
    """Sales, units and buyers by year, channel and product group."""
    rows = accepted_articles.withColumn("year", F.year("purchase_date"))
    agg = buyer_rollup(rows, ["year", "sales_channel_id", "product_group_name"])
    return agg.select(
        F.col("year").cast("int").alias("year"),
        channel_name("sales_channel_id").alias("channel_name"),
        "product_group_name",
        "sales",
        "units",
        "buyers",
    )


SALES_CUBE_GROUP_CHANNEL_YEAR_SQL = "WITH" + ACCEPTED_ARTICLES_SQL_CTE + """
SELECT CAST(year(purchase_date) AS INTEGER) AS year,
       CASE sales_channel_id WHEN 1 THEN 'Store' WHEN 2 THEN 'Online' END AS channel_name,
       product_group_name, sum(price) AS sales, count(*) AS units, count(DISTINCT customer_id) AS buyers
FROM accepted_articles GROUP BY 1, 2, 3
"""

BASKET_KEY = ("customer_id", "purchase_date", "sales_channel_id")


def basket_summary_monthly(accepted: DataFrame) -> DataFrame:
    """Per month: baskets (customer, date, channel), items and value per basket, largest basket."""
    baskets = accepted.groupBy(*BASKET_KEY, "month").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("value")
    )
    agg = baskets.groupBy("month").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("items").alias("_items"),
        F.sum("value").alias("_value"),
        F.max("items").alias("max_items"),
    )
    return agg.select(
        "month",
        "baskets",
        safe_divide("_items", "baskets").alias("avg_items"),
        safe_divide("_value", "baskets").alias("avg_value"),
        "max_items",
    )


BASKET_SUMMARY_MONTHLY_SQL = "WITH" + ACCEPTED_SQL_CTE + """,
b AS (SELECT month, customer_id, purchase_date, sales_channel_id, count(*) AS items, sum(price) AS value
      FROM accepted GROUP BY 1, 2, 3, 4)
SELECT month, count(*) AS baskets, CAST(sum(items) AS DOUBLE) / count(*) AS avg_items,
       sum(value) / count(*) AS avg_value, max(items) AS max_items
FROM b GROUP BY month
"""


# How many of the most frequent articles seed the lower bound of the k-th
# pair count.  Any value gives the exact answer; a larger one prunes more.
PAIR_SEED_ARTICLES = 200


def _pair_counts(items: DataFrame) -> DataFrame:
    """Baskets per article pair (a < b) from distinct (basket, article) rows.

    Baskets holding a single article form no pair and are dropped first; the
    basket-size window is partitioned like the self-join that follows.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy(*BASKET_KEY))
    items = items.withColumn("_size", size).where(F.col("_size") > 1).drop("_size")
    a = items.select(*BASKET_KEY, F.col("article_id").alias("article_a"))
    b = items.select(*BASKET_KEY, F.col("article_id").alias("article_b"))
    pairs = a.join(b, list(BASKET_KEY), "inner").where(F.col("article_a") < F.col("article_b"))
    return pairs.groupBy("article_a", "article_b").agg(F.count(F.lit(1)).alias("baskets"))


def co_purchase_pairs(accepted: DataFrame, k: int = 100, seed_articles: int = PAIR_SEED_ARTICLES) -> DataFrame:
    """The k article pairs bought together in the most baskets (customer, date, channel).

    Exact, without pairing every article of every basket: a pair found in T
    baskets needs both articles in at least T baskets.  The pairs among the
    ``seed_articles`` most frequent articles give a lower bound T on the k-th
    best pair count; only articles in at least T baskets are then paired, and
    every pair reaching T is counted, so ties at the boundary are kept.
    """
    spark = accepted.sparkSession
    # Read by every pass below; kept (memory, then disk) instead of recomputed,
    # and released once the k pairs are known.
    items = accepted.select(*BASKET_KEY, "article_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        support = items.groupBy("article_id").agg(F.count(F.lit(1)).alias("support"))
        seeds = support.orderBy(F.col("support").desc(), "article_id").limit(seed_articles)
        # At most seed_articles rows: a bounded broadcast.
        seed_items = items.join(F.broadcast(seeds.select("article_id")), "article_id", "left_semi")
        kth = _pair_counts(seed_items).orderBy(F.col("baskets").desc()).limit(k)
        bound_row = kth.agg(F.count(F.lit(1)).alias("n"), F.min("baskets").alias("t")).first()
        threshold = int(bound_row["t"]) if bound_row["n"] >= k else 1
        frequent = support.where(F.col("support") >= threshold).select("article_id")
        candidates = items.join(frequent, "article_id", "left_semi")
        pairs = _pair_counts(candidates).where(F.col("baskets") >= threshold)
        order = [F.col("baskets").desc(), F.col("article_a").asc(), F.col("article_b").asc()]
        top = pairs.orderBy(*order).limit(k).collect()
    finally:
        items.unpersist()
    # The answer is the k best pairs (a bounded list), ranked in order.
    ranked = [(n + 1, r["article_a"], r["article_b"], r["baskets"]) for n, r in enumerate(top)]
    return spark.createDataFrame(ranked, "rank int, article_a bigint, article_b bigint, baskets bigint")


CO_PURCHASE_PAIRS_SQL = "WITH" + ACCEPTED_SQL_CTE + """,
items AS (SELECT DISTINCT customer_id, purchase_date, sales_channel_id, article_id FROM accepted),
pairs AS (
  SELECT x.article_id AS article_a, y.article_id AS article_b, count(*) AS baskets
  FROM items x JOIN items y
    ON x.customer_id = y.customer_id AND x.purchase_date = y.purchase_date
   AND x.sales_channel_id = y.sales_channel_id AND x.article_id < y.article_id
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY baskets DESC, article_a, article_b) AS INTEGER) AS rank,
       article_a, article_b, baskets
FROM pairs ORDER BY baskets DESC, article_a, article_b LIMIT 100
"""


# Days within which a second purchase in the same product group counts as a repeat.
REPEAT_WINDOW_DAYS = 90


def repeat_purchase_rate_by_group(accepted_articles: DataFrame, window_days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Share of each product group's buyers who buy in the group again within ``window_days``.

    A buyer repeats when a second, later purchase date in the group falls at
    most ``window_days`` after the buyer's first date in the group.  The
    per-(customer, group) date sets are bounded by the date span.
    """
    per_buyer = accepted_articles.groupBy("product_group_name", "customer_id").agg(
        F.array_sort(F.collect_set("purchase_date")).alias("_dates")
    )
    gap = F.datediff(F.try_element_at("_dates", F.lit(2)), F.col("_dates")[0])
    agg = per_buyer.groupBy("product_group_name").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(gap <= window_days).alias("repeat_buyers"),
    )
    return agg.select(
        "product_group_name", "buyers", "repeat_buyers",
        safe_divide("repeat_buyers", "buyers").alias("repeat_rate"),
    )


REPEAT_PURCHASE_RATE_BY_GROUP_SQL = "WITH" + ACCEPTED_ARTICLES_SQL_CTE + """,
d AS (SELECT DISTINCT product_group_name, customer_id, purchase_date FROM accepted_articles),
r AS (
  SELECT product_group_name, customer_id, purchase_date,
         row_number() OVER (PARTITION BY product_group_name, customer_id ORDER BY purchase_date) AS rn
  FROM d
),
g AS (
  SELECT f.product_group_name, f.customer_id, date_diff('day', f.purchase_date, s.purchase_date) AS gap
  FROM r f LEFT JOIN r s
    ON s.customer_id = f.customer_id AND s.product_group_name IS NOT DISTINCT FROM f.product_group_name AND s.rn = 2
  WHERE f.rn = 1
)
SELECT product_group_name, count(*) AS buyers, count(*) FILTER (WHERE gap <= 90) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE gap <= 90) AS DOUBLE) / count(*) AS repeat_rate
FROM g GROUP BY 1
"""

# Price bands: (label, lowest price included, highest price excluded).
PRICE_BANDS = (("under 10", None, 10.0), ("10-25", 10.0, 25.0), ("25-50", 25.0, 50.0), ("50+", 50.0, None))


def price_band(price: str = "price") -> Column:
    """Label of the band a price falls in."""
    p = F.col(price)
    expr = None
    for label, lo, hi in PRICE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (p >= lo)
        if hi is not None:
            cond = cond & (p < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def price_band_mix(accepted: DataFrame) -> DataFrame:
    """Units and sales per price band, month and channel, with the band's share of the month's units."""
    agg = accepted.groupBy("month", "sales_channel_id", price_band().alias("price_band")).agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("sales")
    )
    # Aggregated rows: at most bands x channels per month.
    month_units = F.sum("units").over(Window.partitionBy("month", "sales_channel_id"))
    return agg.select(
        "month",
        channel_name("sales_channel_id").alias("channel_name"),
        "price_band",
        "units",
        "sales",
        safe_divide("units", month_units).alias("unit_share"),
    )


PRICE_BAND_MIX_SQL = "WITH" + ACCEPTED_SQL_CTE + """,
b AS (
  SELECT month, sales_channel_id, price,
         CASE WHEN price < 10 THEN 'under 10' WHEN price < 25 THEN '10-25'
              WHEN price < 50 THEN '25-50' ELSE '50+' END AS price_band
  FROM accepted
),
agg AS (SELECT month, sales_channel_id, price_band, count(*) AS units, sum(price) AS sales FROM b GROUP BY 1, 2, 3)
SELECT month, CASE sales_channel_id WHEN 1 THEN 'Store' WHEN 2 THEN 'Online' END AS channel_name,
       price_band, units, sales,
       CAST(units AS DOUBLE) / sum(units) OVER (PARTITION BY month, sales_channel_id) AS unit_share
FROM agg
"""
