"""Measures over the star schema, evaluated for any slice of its dimensions.

``star_join`` joins the facts only to the dimensions that own the attributes
a question names; filters flow from dimensions to facts, never between
dimensions.  Measures:

* total sales (sum of price, quantity is not multiplied in), units (sum of
  quantity), average price (sales / units, blank without units);
* customers: distinct buyers in the sliced facts; customer base: every
  customer of the dimension, buyer or not;
* prior-year sales: the same period one year earlier under the same
  non-date filters, and the growth against it;
* new customers (first purchase, over all history, falls in the period),
  returning customers and the returning share of the period's buyers.

The calendar grows with the date span, not with the data, so it is the one
dimension broadcast explicitly.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import month_key, month_start, shift_months
from vitrine.functions.numeric import safe_divide
from vitrine.plans.star import Star

# Dimension table -> its surrogate key in the facts.
DIMENSION_KEYS = {
    "d_date": "date_key",
    "d_article": "article_key",
    "d_customer": "customer_key",
    "d_channel": "channel_key",
}
BOUNDED_DIMENSIONS = {"d_date", "d_channel"}


def _owner(star: Star, attribute: str) -> str:
    tables = star.tables()
    for dim, key in DIMENSION_KEYS.items():
        if attribute != key and attribute in tables[dim].columns:
            return dim
    raise ValueError(f"no dimension has the attribute {attribute!r}")


def star_join(star: Star, attributes: Iterable[str]) -> DataFrame:
    """Facts with the named dimension attributes, joining only the dimensions needed."""
    tables = star.tables()
    needed: dict[str, list[str]] = {}
    for a in dict.fromkeys(attributes):
        needed.setdefault(_owner(star, a), []).append(a)
    facts = star.f_transactions
    for dim, attrs in needed.items():
        key = DIMENSION_KEYS[dim]
        side = tables[dim].select(key, *attrs)
        if dim in BOUNDED_DIMENSIONS:
            side = F.broadcast(side)
        facts = facts.join(side, key, "inner")
    return facts


def _apply(rows: DataFrame, where: Mapping[str, object] | None) -> DataFrame:
    for attr, value in (where or {}).items():
        values = list(value) if isinstance(value, (list, tuple, set)) else [value]
        rows = rows.where(F.col(attr).isin(values))
    return rows


def measures(star: Star, by: Iterable[str] = (), where: Mapping[str, object] | None = None) -> DataFrame:
    """total_sales, units, avg_price and customers per group of ``by`` attributes."""
    by = list(by)
    rows = _apply(star_join(star, [*by, *(where or {})]), where)
    per_buyer = rows.groupBy(*by, "customer_key").agg(
        F.sum("price").alias("_sales"), F.sum("quantity").alias("_units")
    )
    agg = per_buyer.groupBy(*by).agg(
        F.sum("_sales").alias("total_sales"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units"),
        F.count(F.lit(1)).alias("customers"),
    )
    return agg.select(*by, "total_sales", "units", safe_divide("total_sales", "units").alias("avg_price"), "customers")


def customer_base(star: Star) -> DataFrame:
    """Every customer of the dimension, buyer or not."""
    return star.d_customer.agg(F.count(F.lit(1)).alias("customer_base"))


def _period(grain: str):
    if grain == "month":
        return month_start("full_date")
    if grain == "year":
        return F.year("full_date")
    raise ValueError("grain must be 'month' or 'year'")


def first_purchases(star: Star) -> DataFrame:
    """Each buyer's first purchase date and month over all facts, before any filter."""
    rows = star_join(star, ["full_date"])
    first = rows.groupBy("customer_key").agg(F.min("full_date").alias("first_date"))
    return first.select("customer_key", "first_date", month_key("first_date").alias("first_month"))


def sales_prior_year(star: Star, grain: str = "month", where: Mapping[str, object] | None = None) -> DataFrame:
    """Sales per period beside the same period a year earlier under the same non-date filters."""
    rows = _apply(star_join(star, ["full_date", *(where or {})]), where)
    per = rows.groupBy(_period(grain).alias("period")).agg(F.sum("price").alias("total_sales"))
    shifted = shift_months("period", 12) if grain == "month" else F.col("period") + 1
    prior = per.select(shifted.alias("period"), F.col("total_sales").alias("sales_prior_year"))
    out = per.join(prior, "period", "left")
    label = month_key("period") if grain == "month" else F.col("period").cast("int")
    return out.select(
        label.alias("period"),
        "total_sales",
        "sales_prior_year",
        safe_divide(F.col("total_sales") - F.col("sales_prior_year"), "sales_prior_year").alias("growth"),
    )


def new_and_returning(star: Star, grain: str = "month", where: Mapping[str, object] | None = None) -> DataFrame:
    """Per period: buyers, new buyers (first period over all history), returning buyers, returning share."""
    firsts = first_purchases(star).select(
        "customer_key", (month_start("first_date") if grain == "month" else F.year("first_date")).alias("_first")
    )
    rows = _apply(star_join(star, ["full_date", *(where or {})]), where)
    buyers = rows.select("customer_key", _period(grain).alias("period")).distinct()
    tagged = buyers.join(firsts, "customer_key", "inner")
    agg = tagged.groupBy("period").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_first") == F.col("period")).alias("new_customers"),
    )
    returning = F.col("customers") - F.col("new_customers")
    label = month_key("period") if grain == "month" else F.col("period").cast("int")
    return agg.select(
        label.alias("period"),
        "customers",
        "new_customers",
        returning.alias("returning_customers"),
        safe_divide(returning, "customers").alias("retention_rate"),
    )
