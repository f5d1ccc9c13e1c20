"""Approximate and predictive reports.

Sketch aggregates (HyperLogLog++ for distinct buyers, Greenwald-Khanna for
quantiles) merge partial results from every task, so their cost and memory
stay flat however large a month or a product group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import month_key, month_start, shift_months
from vitrine.functions.numeric import safe_divide
from vitrine.operators.cleanse import ACCEPTED_SQL_CTE
from vitrine.workspace import settle

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# month well inside a 5% error.
BUYERS_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.95)


def approx_buyers_by_month(accepted: DataFrame, rsd: float = BUYERS_RSD) -> DataFrame:
    """Estimated distinct buyers per month."""
    return accepted.groupBy("month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers")
    )


def approx_price_quantiles_by_group(accepted_articles: DataFrame) -> DataFrame:
    """Approximate price quartiles and 95th percentile per product group."""
    q = F.percentile_approx("price", list(QUANTILES), QUANTILE_ACCURACY)
    agg = accepted_articles.groupBy("product_group_name").agg(q.alias("_q"))
    return agg.select(
        "product_group_name",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p95"))],
    )


def approx_heavy_articles(accepted: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Articles that each take at least ``min_share`` of all units.

    Units per article are counted exactly with map-side partial aggregation,
    which is as cheap as a sketch and leaves no error.  The counts are written, and
    their total is taken from them, so the log is read once.
    """
    units = accepted.groupBy("article_id").agg(F.count(F.lit(1)).cast("double").alias("approx_units"))
    units = settle(units, "article-units")
    total = units.agg(F.sum("approx_units")).scalar()
    share = F.col("approx_units") / total
    return units.where(share >= min_share).select("article_id", "approx_units", share.alias("share"))


APPROX_HEAVY_ARTICLES_SQL = "WITH" + ACCEPTED_SQL_CTE + """,
u AS (SELECT article_id, CAST(count(*) AS DOUBLE) AS approx_units FROM accepted GROUP BY 1)
SELECT article_id, approx_units, approx_units / (SELECT count(*) FROM accepted) AS share
FROM u WHERE approx_units >= 0.01 * (SELECT count(*) FROM accepted)
"""

# Months of history the trend is fitted on.
TREND_MONTHS = 12
# Months compared with the same months a year earlier to measure growth.
GROWTH_MONTHS = 6


def sales_forecast_by_group(
    accepted_articles: DataFrame, trend_months: int = TREND_MONTHS, growth_months: int = GROWTH_MONTHS
) -> DataFrame:
    """Next month's sales per product group from its monthly history.

    The forecast is the group's sales in the same month a year earlier,
    scaled by its year-over-year growth over the last ``growth_months``
    complete months (a month is complete when the data reaches its last
    day).  Without sales a year back it falls back to a least-squares trend
    over the last ``trend_months`` months.  Months without sales count as 0
    from the group's first month on; forecasts are never negative.

    Sales per group and month are written, and all else is computed from them, so the
    log is read once.
    """
    monthly = accepted_articles.groupBy(
        "product_group_name", month_start("purchase_date").alias("m")
    ).agg(F.sum("price").alias("sales"), F.max("purchase_date").alias("last_day"))
    monthly = settle(monthly, "monthly-group-sales")
    last_day_seen = monthly.agg(F.max("last_day")).scalar()
    last_m = F.trunc(last_day_seen, "month")
    complete_end = F.when(last_day_seen == F.last_day(last_day_seen), last_m).otherwise(shift_months(last_m, -1))
    firsts = monthly.groupBy("product_group_name").agg(F.min("m").alias("first_m"))
    # Dense monthly series per group, from its first month to the last month
    # of the data: bounded by the date span.
    grid = firsts.select(
        "product_group_name",
        F.explode(F.sequence("first_m", last_m, F.expr("INTERVAL 1 MONTH"))).alias("m"),
    )
    # The null group is a group of its own, so its key is matched null-safely.
    g, mo = grid.alias("g"), monthly.alias("mo")
    on = F.col("g.product_group_name").eqNullSafe(F.col("mo.product_group_name")) & (F.col("g.m") == F.col("mo.m"))
    series = g.join(mo, on, "left").select(
        F.col("g.product_group_name").alias("product_group_name"),
        F.col("g.m").alias("m"),
        F.coalesce(F.col("mo.sales"), F.lit(0.0)).alias("sales"),
    )
    series = series.withColumn("last_m", last_m).withColumn("complete_end", complete_end)
    x = F.months_between("m", "last_m").cast("double")
    back = F.months_between("complete_end", "m").cast("int")
    target = shift_months("last_m", 1)
    fit = series.groupBy("product_group_name").agg(
        F.regr_slope(F.when(x > -trend_months, F.col("sales")), x).alias("_slope"),
        F.regr_intercept(F.when(x > -trend_months, F.col("sales")), x).alias("_intercept"),
        F.count_if(x > -trend_months).alias("history_months"),
        F.max(F.when(x == 0, F.col("sales"))).alias("last_month_sales"),
        F.max(F.when(F.col("m") == shift_months(target, -12), F.col("sales"))).alias("seasonal_naive"),
        F.sum(F.when(back.between(0, growth_months - 1), F.col("sales"))).alias("_recent"),
        F.sum(F.when(back.between(12, 12 + growth_months - 1), F.col("sales"))).alias("_year_before"),
        F.first(target).alias("_target"),
    )
    trend = F.greatest(F.lit(0.0), F.coalesce(F.col("_intercept") + F.col("_slope"), F.col("last_month_sales")))
    growth = safe_divide("_recent", "_year_before")
    seasonal = F.col("seasonal_naive") * F.coalesce(growth, F.lit(1.0))
    forecast = F.greatest(F.lit(0.0), F.coalesce(seasonal, trend))
    return fit.select(
        "product_group_name",
        month_key("_target").alias("forecast_month"),
        F.col("history_months").cast("long").alias("history_months"),
        "last_month_sales",
        trend.alias("trend_forecast"),
        "seasonal_naive",
        growth.alias("yoy_growth"),
        forecast.alias("forecast"),
    )
