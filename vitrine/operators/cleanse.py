"""Which purchase rows can become facts, and why the others cannot.

A purchase row is accepted when it has a purchase date and a price (NaN is
missing), its customer_id equals a register id exactly (case and spaces
count), its article_id is in the catalogue and its channel is 1 (Store) or 2
(Online).  Identical rows are separate units and are all kept.

The null and channel tests are written on the raw columns first so that
Spark pushes them into the Parquet scan; membership is two left-semi joins,
which never multiply rows even when a dimension repeats an id.  The catalogue's ids,
eight bytes each, are sent to every task, so the log is shuffled by customer only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import month_key, parse_date
from vitrine.functions.numeric import is_missing, nan_to_null
from vitrine.operators.dimensions import article_attributes
from vitrine.schemas import ONLINE, PURCHASE_COLUMNS, STORE
from vitrine.workspace import to_every_task

# Columns of an accepted purchase, in order.
ACCEPTED_COLUMNS = (
    "purchase_date",
    "month",
    "customer_id",
    "article_id",
    "price",
    "sales_channel_id",
    "ingest_ts",
)

# Quarantine reasons, in the order the checks run.
REASONS = ("missing_date", "missing_price", "unknown_customer", "unknown_article", "unknown_channel")


def purchase_log(purchases: DataFrame) -> DataFrame:
    """The raw log in typed columns, one row per input row, nothing dropped.

    purchase_date is the calendar date of t_dat, month its 'yyyy-MM', price
    a double with NaN turned into null and the channel widened to int (unknown
    values kept).  Columns beyond the six known ones pass through.
    """
    known = set(PURCHASE_COLUMNS)
    extra = [F.col(c) for c in purchases.columns if c not in known]
    return purchases.select(
        parse_date("t_dat").alias("purchase_date"),
        month_key(parse_date("t_dat")).alias("month"),
        F.col("customer_id"),
        F.col("article_id"),
        nan_to_null("price").alias("price"),
        F.col("sales_channel_id").cast("int").alias("sales_channel_id"),
        F.col("ingest_ts"),
        *extra,
    )


def complete_rows(purchases: DataFrame) -> DataFrame:
    """Rows with a date, a price, a customer id and a known channel (scan-level tests)."""
    return purchases.where(
        F.col("t_dat").isNotNull()
        & F.col("price").isNotNull()
        & ~F.isnan("price")
        & F.col("customer_id").isNotNull()
        & F.col("sales_channel_id").isin(STORE, ONLINE)
    )


def _typed(rows: DataFrame) -> DataFrame:
    return rows.select(
        parse_date("t_dat").alias("purchase_date"),
        month_key(parse_date("t_dat")).alias("month"),
        "customer_id",
        "article_id",
        "price",
        F.col("sales_channel_id").cast("int").alias("sales_channel_id"),
        "ingest_ts",
    )


def accepted_rows(purchases: DataFrame, articles: DataFrame, customers: DataFrame) -> DataFrame:
    """The purchase rows that become facts, with the log's own columns."""
    rows = complete_rows(purchases)
    rows = rows.join(to_every_task(articles.select("article_id").distinct()), "article_id", "left_semi")
    rows = rows.join(customers.select("customer_id"), "customer_id", "left_semi")
    return rows.select(*purchases.columns)


def accepted_purchases(purchases: DataFrame, articles: DataFrame, customers: DataFrame) -> DataFrame:
    """The purchase rows that become facts, keyed by business ids."""
    return _typed(accepted_rows(purchases, articles, customers))


def article_sales(purchases: DataFrame, articles: DataFrame, customers: DataFrame, *by: str) -> DataFrame:
    """Accepted purchases summed per article and ``by``, with the article's warehouse attributes.

    ``price`` is the sum of prices, ``exact`` the same as a decimal, which doesn't depend
    on the order of the rows (prices of 10^12 and more are left out of it; Spark skips it
    where it isn't used), and ``units`` the number of rows.  Summing
    comes before the join, so no purchase row is shuffled by its article; the join
    drops unknown articles.  An article id whose kept columns disagree fails the job.
    """
    rows = _typed(complete_rows(purchases).join(customers.select("customer_id"), "customer_id", "left_semi"))
    sums = rows.groupBy("article_id", *by).agg(
        F.sum("price").alias("price"),
        F.sum(F.col("price").try_cast("decimal(28,16)")).alias("exact"),
        F.count(F.lit(1)).alias("units"),
    )
    return sums.join(article_attributes(articles), "article_id", "inner")


def accepted_with_articles(
    purchases: DataFrame, articles: DataFrame, customers: DataFrame
) -> DataFrame:
    """Accepted purchases with the article's warehouse attributes.

    The inner join with the deduplicated catalogue doubles as the article
    membership test, so the fact side is shuffled once per key.  An article id
    whose kept columns disagree fails the job.
    """
    rows = complete_rows(purchases)
    rows = rows.join(customers.select("customer_id"), "customer_id", "left_semi")
    rows = _typed(rows)
    return rows.join(article_attributes(articles), "article_id", "inner")


def rejection_reason(article: str, customer: str) -> F.Column:
    """The first check that a purchase row fails, null if it is accepted.

    ``article`` and ``customer`` name columns that are null where the row's id is unknown.
    """
    return (
        F.when(F.col("t_dat").isNull(), "missing_date")
        .when(is_missing("price"), "missing_price")
        .when(F.col(customer).isNull(), "unknown_customer")
        .when(F.col(article).isNull(), "unknown_article")
        .when(
            F.col("sales_channel_id").isNull() | ~F.col("sales_channel_id").isin(STORE, ONLINE),
            "unknown_channel",
        )
    )


def classify_purchases(purchases: DataFrame, articles: DataFrame, customers: DataFrame) -> DataFrame:
    """Every purchase row with ``reason``: null when accepted, else the first failed check."""
    known_articles = articles.select("article_id").distinct().withColumn("_known_article", F.lit(True))
    known_customers = (
        customers.select("customer_id")
        .where(F.col("customer_id").isNotNull())
        .distinct()
        .withColumn("_known_customer", F.lit(True))
    )
    rows = purchases.join(known_articles, "article_id", "left").join(
        known_customers, "customer_id", "left"
    )
    reason = rejection_reason("_known_article", "_known_customer")
    return rows.withColumn("reason", reason).drop("_known_article", "_known_customer")


def quarantine(purchases: DataFrame, articles: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows that cannot become facts, unchanged, with the reason they failed."""
    classified = classify_purchases(purchases, articles, customers)
    return classified.where(F.col("reason").isNotNull()).select(*purchases.columns, "reason")


# Reference SQL (DuckDB dialect) for the accepted rows, used as a common
# table expression by the reference queries of the reports.  Views named
# purchases, articles and customers hold the raw tables.
ACCEPTED_SQL_CTE = """
accepted AS (
  SELECT CAST(p.t_dat AS DATE) AS purchase_date,
         strftime(CAST(p.t_dat AS DATE), '%Y-%m') AS month,
         p.customer_id, p.article_id, p.price,
         CAST(p.sales_channel_id AS INTEGER) AS sales_channel_id, p.ingest_ts
  FROM purchases p
  WHERE p.t_dat IS NOT NULL AND p.price IS NOT NULL AND NOT isnan(p.price)
    AND p.sales_channel_id IN (1, 2)
    AND p.customer_id IN (SELECT customer_id FROM customers)
    AND p.article_id IN (SELECT article_id FROM articles)
)"""

# Reference SQL for accepted rows with their article attributes (one row per
# article id after dropping repeated catalogue rows).
ACCEPTED_ARTICLES_SQL_CTE = ACCEPTED_SQL_CTE + """,
article_attrs AS (
  SELECT DISTINCT article_id, product_code, product_type_no, product_group_name,
         graphical_appearance_no, colour_group_name, garment_group_name
  FROM articles
),
accepted_articles AS (
  SELECT a.*, r.product_code, r.product_type_no, r.product_group_name,
         r.graphical_appearance_no, r.colour_group_name, r.garment_group_name
  FROM accepted a JOIN article_attrs r USING (article_id)
)"""

QUARANTINE_SQL = """
WITH classified AS (
  SELECT p.*,
    CASE
      WHEN p.t_dat IS NULL THEN 'missing_date'
      WHEN p.price IS NULL OR isnan(p.price) THEN 'missing_price'
      WHEN p.customer_id IS NULL
           OR p.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
        THEN 'unknown_customer'
      WHEN p.article_id IS NULL OR p.article_id NOT IN (SELECT article_id FROM articles)
        THEN 'unknown_article'
      WHEN p.sales_channel_id IS NULL OR p.sales_channel_id NOT IN (1, 2) THEN 'unknown_channel'
    END AS reason
  FROM purchases p
)
SELECT t_dat, customer_id, article_id, price, sales_channel_id, ingest_ts, reason
FROM classified WHERE reason IS NOT NULL
"""

PURCHASE_LOG_SQL = """
SELECT CAST(t_dat AS DATE) AS purchase_date,
       strftime(CAST(t_dat AS DATE), '%Y-%m') AS month,
       customer_id, article_id,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       CAST(sales_channel_id AS INTEGER) AS sales_channel_id, ingest_ts
FROM purchases
"""
