"""All dashboard measures of a reporting period, sliced by every attribute of the star."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import iso_week
from vitrine.functions.numeric import safe_divide
from vitrine.operators.cleanse import ACCEPTED_ARTICLES_SQL_CTE, accepted_purchases, accepted_with_articles
from vitrine.operators.dimensions import customer_attributes
from vitrine.operators.subset import filter_date_range, trailing_window
from vitrine.plans.sales import channel_name
from vitrine.schemas import ARTICLE_ATTRIBUTES
from vitrine.workspace import run_dir

#: Attributes of the article, the buyer and the channel.
PLAIN_ATTRIBUTES = (*ARTICLE_ATTRIBUTES, "age", "postal_code", "channel_name")
#: Attributes of the purchase date, each with the function that gives its value.
CALENDAR_ATTRIBUTES = {"year": F.year, "month": F.month, "week": iso_week}
#: Purchases whose buyers a task takes, on average.  Each adds to a slice of every attribute, and a task holds the
#: sums of all its slices and buyers in memory.
PURCHASES_PER_TASK = 100_000


def _cell(attribute: str, value: Column, sales: Column, units: Column, prior: Column, new: Column) -> Column:
    return F.struct(
        F.lit(attribute).alias("attribute"),
        value.cast("string").alias("value"),
        sales.cast("double").alias("sales"),
        units.cast("long").alias("units"),
        prior.cast("double").alias("prior"),
        F.coalesce(new, F.lit(False)).alias("new"),
    )


def _prior_cells(attribute: str, value_of: Callable) -> Column:
    """A sale counts for the calendar slices of the dates one year later, once for each slice."""
    nothing, values = F.lit(None), F.array_distinct(F.transform("year_later", value_of))
    return F.transform(values, lambda v: _cell(attribute, v, nothing, nothing, F.col("price"), F.lit(False)))


def _cells(start: Column) -> Column:
    """What one purchase adds to each slice, in the period itself and as a sale of the year before."""
    day, first, price, nothing = F.col("purchase_date"), F.col("first_date"), F.col("price"), F.lit(None)
    now, new = F.col("in_period"), F.col("in_period") & (first >= start)
    sales, units = F.when(now, price), F.when(now, 1)
    prior = F.when(F.size("year_later") > 0, price)
    plain = [_cell(a, F.col(a), sales, units, prior, new) for a in PLAIN_ATTRIBUTES]
    dated = [_cell(a, f(day), sales, units, nothing, new & (f(first) == f(day))) for a, f in CALENDAR_ATTRIBUTES.items()]
    before = [_prior_cells(a, f) for a, f in CALENDAR_ATTRIBUTES.items()]
    return F.concat(F.array(*plain, *dated), *before)


def _dealt(rows: DataFrame, purchases: int) -> DataFrame:
    """Rows dealt out by buyer over partitions whose number grows with the log's ``purchases``, so that none grows itself.

    They are more than the usual number: Spark would take a shuffle into the usual number for the
    one before it, whose partitions it may merge into a few large ones.
    """
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(usual + -(-purchases // PURCHASES_PER_TASK), "customer_id")


def measures_by_attribute(
    purchases: DataFrame, articles: DataFrame, customers: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """One row per attribute and value with accepted purchases dated within [start, end].

    ``end`` is by default the latest accepted date, ``start`` six calendar months before
    ``end``.  Prior-year sales are those on the slice's dates moved back a year.  A buyer
    is new if the first accepted purchase of all history falls on the slice's dates.

    The whole log is read once, for each buyer's first date; all else reads only the
    period and the year before it.  Purchases are summed per slice and buyer first, in
    tasks of bounded size, so a slice with very many of them never meets in one task.
    """
    spark = purchases.sparkSession
    path = run_dir(spark, "buyers")
    accepted_purchases(purchases, articles, customers).groupBy("customer_id").agg(
        F.min("purchase_date").alias("first_date"),
        F.max("purchase_date").alias("last_date"),
        F.count(F.lit(1)).alias("purchases"),
    ).write.parquet(path)
    buyers = spark.read.parquet(path)
    latest, accepted = buyers.agg(F.max("last_date"), F.coalesce(F.sum("purchases"), F.lit(0))).first()
    end = end or latest
    start = start or trailing_window(end)[0]
    low, high = F.lit(start).cast("date"), F.lit(end).cast("date")

    rows = accepted_with_articles(filter_date_range(purchases, trailing_window(start, 12)[0], end), articles, customers)
    later = F.add_months("purchase_date", 12)
    moved = F.filter(
        F.array(later, F.date_add(later, 1)),  # 29 February moves back to the 28th
        lambda d: d.between(low, high) & (F.add_months(d, -12) == F.col("purchase_date")),
    )
    rows = (
        rows.withColumn("in_period", F.col("purchase_date").between(low, high))
        .withColumn("year_later", moved)
        .where(F.col("in_period") | (F.size("year_later") > 0))
        .withColumn("channel_name", channel_name("sales_channel_id"))
    )
    register = buyers.select("customer_id", "first_date").join(customer_attributes(customers), "customer_id")
    # Both sides are dealt out: a join takes over the partitions of a side that isn't.
    rows = _dealt(rows, accepted).join(_dealt(register, accepted), "customer_id")
    per_buyer = (
        rows.select("customer_id", F.inline(_cells(low)))
        .groupBy("attribute", "value", "customer_id")
        .agg(F.sum("sales").alias("sales"), F.sum("units").alias("units"), F.sum("prior").alias("prior"), F.bool_or("new").alias("new"))
    )
    sums = per_buyer.groupBy("attribute", "value").agg(
        F.sum("sales").alias("sales"),
        F.sum("units").alias("units"),
        F.count_if(F.col("units") > 0).alias("customers"),
        F.sum("prior").alias("prior_year_sales"),
        F.count_if("new").alias("new_customers"),
    )
    returning = F.col("customers") - F.col("new_customers")
    return sums.where("units > 0").select(
        "attribute",
        "value",
        "sales",
        "units",
        safe_divide("sales", "units").alias("avg_price"),
        "customers",
        "prior_year_sales",
        "new_customers",
        returning.alias("returning_customers"),
        safe_divide(returning, "customers").alias("retention"),
    )


_PLAIN_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS attribute, CAST({a} AS VARCHAR) AS value, false AS dated, * FROM sold" for a in PLAIN_ATTRIBUTES
)
_DATED_SQL = " UNION ALL ".join(
    f"SELECT '{a}', CAST({a}(purchase_date) AS VARCHAR), {a}(purchase_date) = {a}(first_date), * FROM sold"
    for a in CALENDAR_ATTRIBUTES
)
_DAYS_SQL = " UNION ".join(
    f"SELECT '{a}' AS attribute, CAST({a}(day) AS VARCHAR) AS value, before FROM days" for a in CALENDAR_ATTRIBUTES
)

MEASURES_BY_ATTRIBUTE_SQL = "WITH" + ACCEPTED_ARTICLES_SQL_CTE + f""",
firsts AS (SELECT customer_id, min(purchase_date) AS first_date FROM accepted GROUP BY 1),
register AS (
  SELECT DISTINCT customer_id, CAST(round(CASE WHEN isnan(age) THEN NULL ELSE age END) AS INTEGER) AS age, postal_code
  FROM customers
),
period AS (
  SELECT CAST(max(purchase_date) - INTERVAL 6 MONTH AS DATE) AS lo, max(purchase_date) AS hi FROM accepted
),
days AS (
  SELECT CAST(d AS DATE) AS day, CAST(d - INTERVAL 1 YEAR AS DATE) AS before
  FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d FROM period)
),
sold AS (
  SELECT a.*, CASE sales_channel_id WHEN 1 THEN 'Store' ELSE 'Online' END AS channel_name, age, postal_code, first_date
  FROM accepted_articles a JOIN firsts USING (customer_id) JOIN register USING (customer_id)
),
plain AS ({_PLAIN_SQL}),
dated AS ({_DATED_SQL}),
prior AS (
  SELECT attribute, value, sum(price) AS prior_year_sales FROM plain
  WHERE purchase_date IN (SELECT before FROM days) GROUP BY 1, 2
  UNION ALL
  SELECT attribute, value, sum(price) FROM ({_DAYS_SQL}) s JOIN accepted a ON a.purchase_date = s.before GROUP BY 1, 2
),
cells AS (
  SELECT attribute, value, true AS same_slice, purchase_date, first_date, customer_id, price FROM plain
  UNION ALL SELECT attribute, value, dated, purchase_date, first_date, customer_id, price FROM dated t(attribute, value, dated)
),
sums AS (
  SELECT attribute, value, sum(price) AS sales, count(*) AS units, count(DISTINCT customer_id) AS customers,
         count(DISTINCT customer_id) FILTER (WHERE first_date >= lo AND same_slice) AS new_customers
  FROM cells, period WHERE purchase_date BETWEEN lo AND hi GROUP BY 1, 2
)
SELECT s.attribute, s.value, sales, units, sales / units AS avg_price, customers, prior_year_sales, new_customers,
       customers - new_customers AS returning_customers, (customers - new_customers) / customers AS retention
FROM sums s LEFT JOIN prior p ON s.attribute = p.attribute AND s.value IS NOT DISTINCT FROM p.value
"""
